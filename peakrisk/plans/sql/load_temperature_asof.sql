-- uses: load_current, weather_current
WITH hourly AS (
    SELECT area_carga, date_trunc('hour', data_hora_utc) AS hour_utc, avg(temperatura_ar_c) AS degrees
    FROM weather_current WHERE temperatura_ar_c IS NOT NULL GROUP BY ALL)
SELECT l.area_carga, data_referencia, referencia_utc, carga_global_mwmed,
    CASE WHEN referencia_utc <= hour_utc + INTERVAL 3 HOUR THEN hour_utc END AS weather_hour_utc,
    CASE WHEN referencia_utc <= hour_utc + INTERVAL 3 HOUR THEN degrees END AS temperatura_c
FROM load_current l ASOF LEFT JOIN hourly h ON h.area_carga = l.area_carga AND l.referencia_utc >= h.hour_utc
