-- uses: weather_current
WITH reported AS (
    SELECT codigo_estacao, date_trunc('hour', data_hora_utc) AS hour_utc, count(temperatura_ar_c) AS temperatures
    FROM weather_current GROUP BY ALL),
life AS (
    SELECT codigo_estacao, unnest(generate_series(min(hour_utc), max(hour_utc), INTERVAL 1 HOUR)) AS hour_utc
    FROM reported GROUP BY codigo_estacao)
SELECT codigo_estacao, strftime(hour_utc, '%Y') AS ano, strftime(hour_utc, '%m') AS mes, count(*) AS hours_expected,
    count(temperatures) AS hours_reported, count(*) FILTER (temperatures > 0) AS hours_with_temperature,
    hours_with_temperature / hours_expected AS completeness
FROM life LEFT JOIN reported USING (codigo_estacao, hour_utc) GROUP BY 1, 2, 3
