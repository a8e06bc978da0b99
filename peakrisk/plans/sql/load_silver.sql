-- uses: load_json_scan
SELECT area_carga, data_referencia, referencia_utc,
    strftime(referencia_utc, '%Y') AS ano, strftime(referencia_utc, '%m') AS mes,
    COLUMNS('_mwmed$'), data_ingestao_utc, source_file
FROM load_json_scan
WHERE area_carga IS NOT NULL AND data_referencia IS NOT NULL AND referencia_utc IS NOT NULL
    AND carga_global_mwmed IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY area_carga, referencia_utc
    ORDER BY data_ingestao_utc DESC NULLS FIRST, source_file DESC, record_no DESC) = 1
