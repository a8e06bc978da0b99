-- uses: valid_load, daily_demand
WITH thresholds AS (
    SELECT area_carga, list_sort(list(carga_maxima_mwmed))[(95 * count(*) + 99) // 100] AS threshold_mwmed
    FROM daily_demand WHERE data_referencia < DATE '2025-01-01' GROUP BY area_carga)
SELECT area_carga, data_referencia, threshold_mwmed, min(referencia_utc) AS first_hit_utc,
    count(DISTINCT referencia_utc) AS hit_instants, max(carga_global_mwmed) AS highest_mwmed
FROM valid_load JOIN thresholds USING (area_carga)
WHERE data_referencia >= DATE '2025-01-01' AND carga_global_mwmed >= threshold_mwmed GROUP BY ALL
