-- uses: weather_current
SELECT codigo_estacao, data_hora_utc, temperatura_ar_c,
    lag(data_hora_utc) OVER w AS earlier_utc, lag(temperatura_ar_c) OVER w AS earlier_c
FROM weather_current WHERE temperatura_ar_c IS NOT NULL
WINDOW w AS (PARTITION BY codigo_estacao ORDER BY data_hora_utc)
