-- uses: daily_demand
SELECT area_carga, ano, mes, count(*) AS qtd_dias, favg(carga_media_mwmed) AS media_mensal_mwmed,
    max(carga_maxima_mwmed) AS maior_pico_mensal_mwmed, favg(amplitude_carga_mwmed) AS amplitude_media_diaria_mwmed
FROM daily_demand GROUP BY ALL
