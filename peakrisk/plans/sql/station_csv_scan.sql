-- uses: station_lines, station_cells, header_mapping, timed_station_files
WITH lines AS (
    SELECT source_file, line_no FROM station_lines SEMI JOIN timed_station_files USING (source_file)
    WHERE line_no > 9 AND NOT regexp_full_match(line, '[\s\v\x{85}\x{a0}]*')),
used AS (
    SELECT source_file, line_no, target_column AS target, cell,
        nullif(try_cast(regexp_extract(replace(cell, ',', '.'),
            '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE), -9999) AS number
    FROM station_cells JOIN header_mapping USING (source_file, column_no) WHERE is_used)
SELECT source_file, line_no,
    try_strptime(
        replace(regexp_extract(max(cell) FILTER (target = 'data_medicao'), '^\d{4}(/\d\d/|-\d\d-)\d\d$'), '/', '-')
        || ' ' || regexp_extract(max(cell) FILTER (target = 'hora_utc'), '\d{4}'), '%Y-%m-%d %H%M') AS data_hora_utc,
    max(number) FILTER (target = 'precipitacao_total_mm') AS precipitacao_total_mm,
    max(number) FILTER (target = 'temperatura_ar_c') AS temperatura_ar_c,
    max(number) FILTER (target = 'temperatura_max_c') AS temperatura_max_c,
    max(number) FILTER (target = 'temperatura_min_c') AS temperatura_min_c,
    max(number) FILTER (target = 'umidade_relativa_pct') AS umidade_relativa_pct,
    max(number) FILTER (target = 'umidade_max_pct') AS umidade_max_pct,
    max(number) FILTER (target = 'umidade_min_pct') AS umidade_min_pct,
    max(number) FILTER (target = 'radiacao_global_kj_m2') AS radiacao_global_kj_m2,
    max(number) FILTER (target = 'vento_velocidade_ms') AS vento_velocidade_ms,
    max(number) FILTER (target = 'vento_direcao_graus') AS vento_direcao_graus,
    max(number) FILTER (target = 'pressao_atm_estacao_mb') AS pressao_atm_estacao_mb
FROM lines LEFT JOIN used USING (source_file, line_no)
GROUP BY source_file, line_no
