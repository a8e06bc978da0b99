-- uses: load_file_status, load_json_scan, load_silver
SELECT file_path, status, count(record_no) AS rows_read,
    rows_read - count(area_carga) AS null_area, rows_read - count(data_referencia) AS null_date,
    rows_read - count(referencia_utc) AS null_instant, rows_read - count(carga_global_mwmed) AS null_load,
    rows_read - count(area_carga || data_referencia || referencia_utc || carga_global_mwmed) AS rows_rejected,
    rows_read - rows_rejected - coalesce(kept, 0) AS rows_superseded, coalesce(kept, 0) AS rows_kept
FROM load_file_status
LEFT JOIN load_json_scan ON source_file = file_path
LEFT JOIN (SELECT source_file AS file_path, count(*) AS kept FROM load_silver GROUP BY 1) USING (file_path)
GROUP BY file_path, status, kept
