-- uses: load_current
WITH ranked AS (
    SELECT area_carga, strftime(data_referencia, '%Y') AS ano, carga_global_mwmed AS load_mwmed,
        row_number() OVER (PARTITION BY area_carga, ano ORDER BY carga_global_mwmed DESC) AS seq
    FROM load_current),
wanted AS (
    SELECT area_carga, ano, unnest(range(1, 101))::INT AS time_percent, count(*) AS reading_count
    FROM ranked GROUP BY area_carga, ano)
SELECT area_carga, ano, time_percent, load_mwmed, reading_count
FROM wanted JOIN ranked USING (area_carga, ano) WHERE seq = (time_percent * reading_count + 99) // 100
