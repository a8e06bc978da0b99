-- uses: slice_days
SELECT slice_id, count(risk_score) AS qtd_dias, count(*) FILTER (nivel_risco = 'ALTO') AS dias_risco_alto,
    avg(risk_score) AS risco_medio, max(risk_score) AS maior_risco,
    nullif(corr(carga_media_mwmed, temperatura_media_c), 'nan'::DOUBLE) AS correlacao_carga_temperatura
FROM report_slices LEFT JOIN slice_days USING (slice_id) GROUP BY ALL
