-- uses: critical_days
SELECT area_carga, count(*) AS qtd_dias, avg(risk_score) AS risco_medio, max(risk_score) AS maior_risco,
    count(*) FILTER (nivel_risco = 'ALTO') AS dias_risco_alto,
    nullif(corr(carga_media_mwmed, temperatura_media_c), 'nan'::DOUBLE) AS correlacao_carga_temperatura,
    avg(COLUMNS('^(carga|temperatura)_media_'))
FROM critical_days GROUP BY ALL
