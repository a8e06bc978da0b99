-- uses: slice_days
SELECT slice_id, nivel_risco, nivel_ordem, count(risk_score) AS qtd_dias
FROM (SELECT slice_id, unnest(['BAIXO', 'MEDIO', 'ALTO']) AS nivel_risco, unnest([1, 2, 3]) AS nivel_ordem
      FROM report_slices)
LEFT JOIN slice_days USING (slice_id, nivel_risco) GROUP BY ALL
