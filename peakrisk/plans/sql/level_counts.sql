-- uses: critical_days
SELECT nivel_risco, count(*) AS qtd_dias FROM critical_days GROUP BY ALL
