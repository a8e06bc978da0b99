-- uses: demand_weather_daily
SELECT d.area_carga, d.ano, d.mes, count(*) AS pair_count,
    avg(d.carga_media_mwmed) AS carga_media_mwmed, avg(p.carga_media_mwmed) AS previous_carga_media_mwmed,
    avg(d.temperatura_media_c) AS temperatura_media_c, avg(p.temperatura_media_c) AS previous_temperatura_media_c,
    avg(d.carga_media_mwmed) / nullif(avg(p.carga_media_mwmed), 0) AS load_ratio
FROM demand_weather_daily d JOIN demand_weather_daily p
    ON p.area_carga = d.area_carga AND p.ano::INT = d.ano::INT - 1 AND p.mes = d.mes
    AND day(p.data_referencia) = day(d.data_referencia)
GROUP BY 1, 2, 3
