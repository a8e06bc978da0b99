-- uses: demand_weather_daily
SELECT area_carga, min(data_referencia) AS inicio, max(data_referencia) AS fim, count(*) AS qtd_dias,
    nullif(corr(carga_media_mwmed, temperatura_media_c), 'nan'::DOUBLE) AS correlacao_carga_temperatura_media,
    nullif(corr(carga_maxima_mwmed, temperatura_max_observada_c), 'nan'::DOUBLE) AS correlacao_pico_temperatura_maxima
FROM demand_weather_daily GROUP BY ALL
