-- uses: critical_days
SELECT area_carga, min(data_referencia) AS start_day, max(data_referencia) AS end_day, count(*) AS qtd_dias,
    count(*) FILTER (nivel_risco = 'ALTO') AS dias_risco_alto, max(risk_score) AS maior_risco,
    max(COLUMNS('^(carga|temperatura)_max'))
FROM (SELECT *, data_referencia - (row_number() OVER (PARTITION BY area_carga ORDER BY data_referencia))::INT AS streak
      FROM critical_days WHERE risk_score >= 40)
GROUP BY area_carga, streak
