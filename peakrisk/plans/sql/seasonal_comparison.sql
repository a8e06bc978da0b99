-- uses: critical_days
SELECT area_carga, (ano::INT + (mes = '12')::INT) AS season_year,
    CASE WHEN mes IN ('12', '01', '02') THEN 'summer' WHEN mes <= '05' THEN 'autumn'
         WHEN mes <= '08' THEN 'winter' ELSE 'spring' END AS season,
    count(*) AS qtd_dias, count(*) FILTER (nivel_risco = 'ALTO') AS dias_risco_alto, avg(risk_score) AS risco_medio,
    avg(COLUMNS('^(carga|temperatura)_media_')),
    avg(carga_media_mwmed) / nullif(any_value(area_mean), 0) AS relative_load
FROM (SELECT *, avg(carga_media_mwmed) OVER (PARTITION BY area_carga) AS area_mean FROM critical_days)
GROUP BY 1, 2, 3
