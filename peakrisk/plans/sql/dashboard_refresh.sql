-- uses: slice_kpis, slice_days, dashboard_dataset
SELECT slice_id, qtd_dias, risco_medio, maior_risco, correlacao_carga_temperatura, days.* EXCLUDE (slice_id),
    (SELECT count(DISTINCT mes) FROM dashboard_dataset WHERE area_carga = chosen.area_carga) AS month_choices
FROM report_slices chosen JOIN slice_kpis USING (slice_id) JOIN (
    SELECT slice_id, count(*) FILTER (nivel_risco = 'BAIXO') AS dias_risco_baixo,
        count(*) FILTER (nivel_risco = 'MEDIO') AS dias_risco_medio,
        count(*) FILTER (nivel_risco = 'ALTO') AS dias_risco_alto,
        min(data_referencia) AS first_day, max(data_referencia) AS last_day, count(DISTINCT ano || mes) AS month_count,
        first(data_referencia ORDER BY risk_score DESC, carga_maxima_mwmed DESC, data_referencia) AS top_day
    FROM report_slices LEFT JOIN slice_days USING (slice_id)
    GROUP BY slice_id) days USING (slice_id)
