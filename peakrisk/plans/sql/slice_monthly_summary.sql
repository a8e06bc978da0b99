-- uses: slice_days
SELECT slice_id, area_carga, ano, mes, count(*) AS qtd_dias, avg(risk_score) AS risco_medio,
    max(risk_score) AS maior_risco, avg(carga_media_mwmed) AS carga_media_mensal_mwmed,
    avg(temperatura_media_c) AS temperatura_media_mensal_c, ano || '-' || mes AS ano_mes
FROM slice_days GROUP BY ALL
