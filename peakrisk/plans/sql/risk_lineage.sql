-- uses: load_current, weather_current, critical_days
SELECT area_carga, data_referencia, feed, source_file, count(*) AS rows_used, bool_or(is_highest) AS holds_maximum,
    risk_score, nivel_risco
FROM (
    SELECT *, measure = max(measure) OVER (PARTITION BY area_carga, data_referencia, feed) AS is_highest
    FROM (
        SELECT area_carga, data_referencia, 'load' AS feed, source_file, carga_global_mwmed AS measure FROM load_current
        UNION ALL
        SELECT area_carga, data_hora_utc::DATE, 'weather', source_file, temperatura_ar_c FROM weather_current)
    WHERE measure IS NOT NULL)
JOIN critical_days USING (area_carga, data_referencia)
GROUP BY ALL
