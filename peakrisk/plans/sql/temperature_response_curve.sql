-- uses: load_temperature_asof
SELECT area_carga, floor(round(temperatura_c, 6))::BIGINT AS degree_c, count(*) AS reading_count,
    avg(carga_global_mwmed) AS mean_load_mwmed,
    list_sort(list(carga_global_mwmed))[(95 * count(*) + 99) // 100] AS p95_load_mwmed,
    avg(carga_global_mwmed) / nullif(any_value(area_mean), 0) AS relative_load
FROM (SELECT *, avg(carga_global_mwmed) OVER (PARTITION BY area_carga) AS area_mean
      FROM load_temperature_asof WHERE temperatura_c IS NOT NULL)
GROUP BY 1, 2
