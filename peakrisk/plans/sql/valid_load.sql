SELECT
    area_carga, data_referencia, referencia_utc,
    CASE WHEN isfinite(COLUMNS('_mwmed$')) THEN COLUMNS('_mwmed$') END,
    data_ingestao_utc::TIMESTAMP AS data_ingestao_utc, source_file, record_no
FROM (SELECT * REPLACE (timezone('UTC', referencia_utc) AS referencia_utc,
                        timezone('UTC', data_ingestao_utc) AS data_ingestao_utc) FROM load_readings)
WHERE area_carga IS NOT NULL AND data_referencia IS NOT NULL AND referencia_utc IS NOT NULL
    AND isfinite(carga_global_mwmed)
