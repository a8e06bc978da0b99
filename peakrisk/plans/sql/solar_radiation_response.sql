-- uses: daily_demand, daily_weather
SELECT area_carga, ano, mes, count(*) AS qtd_dias, avg(carga_mmgd_media_mwmed) AS solar_mean_mwmed,
    avg(radiacao_media_kj_m2) AS radiation_mean_kj_m2,
    sum(carga_mmgd_media_mwmed) / nullif(sum(carga_media_mwmed), 0) AS solar_share,
    nullif(corr(carga_mmgd_media_mwmed, radiacao_media_kj_m2), 'nan'::DOUBLE) AS solar_radiation_correlation
FROM daily_demand JOIN daily_weather USING (area_carga, data_referencia, ano, mes)
WHERE carga_mmgd_media_mwmed IS NOT NULL AND radiacao_media_kj_m2 IS NOT NULL GROUP BY ALL
