-- uses: load_json_scan, load_file_status
SELECT source_file, record_no,
    concat_ws(',', if(area_carga IS NULL, 'null_area', NULL), if(data_referencia IS NULL, 'null_date', NULL),
        if(referencia_utc IS NULL, 'null_instant', NULL), if(carga_global_mwmed IS NULL, 'null_load', NULL)) AS reason,
    area_carga, data_referencia, referencia_utc, carga_global_mwmed
FROM load_json_scan WHERE reason <> ''
UNION ALL BY NAME
SELECT file_path AS source_file, status AS reason FROM load_file_status WHERE status = 'not_list'
