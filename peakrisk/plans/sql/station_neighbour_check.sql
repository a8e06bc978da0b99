-- uses: weather_current, nearest_stations
WITH hourly AS (
    SELECT codigo_estacao, date_trunc('hour', data_hora_utc) AS hour_utc, avg(temperatura_ar_c) AS degrees
    FROM weather_current WHERE temperatura_ar_c IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT s.codigo_estacao, s.hour_utc, any_value(s.degrees) AS own, avg(o.degrees) AS nearby
    FROM hourly s JOIN nearest_stations n USING (codigo_estacao)
    JOIN hourly o ON o.codigo_estacao = n.neighbour_code AND o.hour_utc = s.hour_utc GROUP BY ALL)
SELECT codigo_estacao, hour_utc::DATE AS data_referencia, count(*)::INT AS hours_compared, avg(own) AS station_mean_c,
    avg(nearby) AS neighbour_mean_c, round(abs(avg(own) - avg(nearby)), 6) > 4 AS is_suspect
FROM compared GROUP BY 1, 2 HAVING count(*) >= 12
