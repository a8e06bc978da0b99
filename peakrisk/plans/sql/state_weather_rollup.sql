-- uses: weather_current
SELECT CASE grouping(main, state) WHEN 0 THEN 'state' WHEN 1 THEN 'area' ELSE 'all' END AS grain,
    coalesce(main, '') AS main_area, coalesce(state, '') AS uf, ano, mes,
    count(*) AS qtd_observacoes, count(DISTINCT codigo_estacao) AS qtd_estacoes,
    avg(temperatura_ar_c) AS temperatura_media_c, max(temperatura_ar_c) AS temperatura_max_observada_c,
    coalesce(sum(precipitacao_total_mm), 0) AS precipitacao_total_mm
FROM (SELECT w.* RENAME (uf AS state), s.area_carga AS main,
          strftime(data_hora_utc, '%Y') AS ano, strftime(data_hora_utc, '%m') AS mes
      FROM weather_current w JOIN state_areas s ON s.uf = w.uf WHERE temperatura_ar_c IS NOT NULL)
GROUP BY ano, mes, ROLLUP (main, state)
