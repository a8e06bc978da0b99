-- uses: weather_current
SELECT count(*) AS row_count, count(DISTINCT codigo_estacao) AS station_count,
    min(data_hora_utc) AS first_utc, max(data_hora_utc) AS last_utc
FROM weather_current
