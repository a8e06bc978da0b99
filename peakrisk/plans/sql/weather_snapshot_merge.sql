-- uses: snapshot_lines
WITH versions AS (
    SELECT snapshot_year, age, codigo_estacao, data_hora_utc, temperatura_ar_c,
        [*COLUMNS('^(precipitacao|temperatura|umidade|radiacao|vento|pressao)_')] AS measures
    FROM snapshot_lines
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_year, age, codigo_estacao, data_hora_utc ORDER BY source_file DESC, line_no DESC) = 1)
SELECT snapshot_year, codigo_estacao, data_hora_utc,
    CASE WHEN o.age IS NULL THEN 'inserted' WHEN n.age IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    o.temperatura_ar_c AS old_temperatura_ar_c, n.temperatura_ar_c AS new_temperatura_ar_c
FROM (FROM versions WHERE age = 2) o
FULL JOIN (FROM versions WHERE age = 1) n USING (snapshot_year, codigo_estacao, data_hora_utc)
WHERE o.measures IS DISTINCT FROM n.measures
