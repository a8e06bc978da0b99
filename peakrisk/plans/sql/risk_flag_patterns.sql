-- uses: critical_days
SELECT * EXCLUDE (last_day), qtd_dias / sum(qtd_dias) OVER (PARTITION BY area_carga) AS day_share, last_day
FROM (SELECT area_carga, COLUMNS('^flag_'), risk_score, nivel_risco, count(*) AS qtd_dias,
          max(data_referencia) AS last_day
      FROM critical_days GROUP BY ALL)
