-- uses: lagged_temperatures
SELECT area_carga, data_referencia, carga_media_mwmed, max(degrees) FILTER (lag_days = 0) AS temperatura_media_c,
    max(degrees) FILTER (lag_days = 1) AS temp_lag1_c, max(degrees) FILTER (lag_days = 2) AS temp_lag2_c,
    max(degrees) FILTER (lag_days = 3) AS temp_lag3_c, avg(degrees) AS temp_mean7_c, count(*)::INT AS days_in_mean7
FROM lagged_temperatures WHERE lag_days < 7 GROUP BY 1, 2, 3 HAVING min(lag_days) = 0
