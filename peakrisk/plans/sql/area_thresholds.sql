-- uses: critical_days
SELECT area_carga, count(*) AS qtd_dias, COLUMNS('^p9') FROM critical_days GROUP BY ALL
