SELECT
    codigo_estacao, timezone('UTC', data_hora_utc) AS data_hora_utc, area_carga, regiao, uf, estacao_nome,
    CASE WHEN isfinite(COLUMNS('itude')) THEN COLUMNS('itude') END,
    nullif(nullif(nullif(nullif(COLUMNS('^(precipitacao|temperatura|umidade|radiacao|vento|pressao)_'),
        -9999), 'nan'::DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE),
    source_file, line_no
FROM weather_readings
WHERE uf IS NOT NULL AND codigo_estacao IS NOT NULL AND data_hora_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY codigo_estacao, data_hora_utc ORDER BY source_file DESC, line_no DESC) = 1
