-- uses: daily_demand, daily_weather
SELECT area_carga, d.data_referencia, carga_media_mwmed, (d.data_referencia - w.data_referencia)::INT AS lag_days,
    temperatura_media_c AS degrees
FROM daily_demand d JOIN daily_weather w USING (area_carga)
WHERE w.data_referencia BETWEEN d.data_referencia - 7 AND d.data_referencia
