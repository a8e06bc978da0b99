-- uses: critical_days, early_load, daily_weather
WITH days AS (
    SELECT area_carga, data_referencia, [avg(carga_global_mwmed), max(carga_global_mwmed),
        max(carga_global_mwmed) - min(carga_global_mwmed), max(temperatura_media_c),
        max(temperatura_max_observada_c)] AS m
    FROM early_load JOIN daily_weather USING (area_carga, data_referencia) GROUP BY ALL),
signals AS (
    SELECT area_carga, data_referencia, unnest([1, 2, 3, 4, 5]) AS signal, unnest(m) AS measure,
        unnest([95, 95, 90, 90, 90]) AS pct, unnest([25, 20, 10, 20, 15]) AS points
    FROM days),
flags AS (
    SELECT *, measure >= list_sort(list(measure) OVER w)[(pct * count(*) OVER w + 99) // 100] - 1e-8 AS is_set
    FROM signals WINDOW w AS (PARTITION BY area_carga, signal)),
published AS (
    SELECT area_carga, data_referencia,
        (sum(points * is_set::INT) + 10 * (bool_and(is_set) FILTER (signal IN (2, 5)))::INT)::INT AS score_before
    FROM flags GROUP BY ALL)
SELECT area_carga, data_referencia, score_before, risk_score AS score_after,
    if(score_before < 40, 'BAIXO', if(score_before < 70, 'MEDIO', 'ALTO')) AS level_before, nivel_risco AS level_after,
    level_before <> level_after AS level_changed
FROM published JOIN critical_days USING (area_carga, data_referencia)
