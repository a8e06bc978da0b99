-- uses: weather_current
SELECT codigo_estacao, data_hora_utc, rule_name, observed, source_file
FROM (
    SELECT *, unnest(['temperature', 'humidity', 'rain', 'wind', 'min_above_max']) AS rule_name,
        unnest([temperatura_ar_c, umidade_relativa_pct, precipitacao_total_mm, vento_velocidade_ms, temperatura_min_c])
            AS observed,
        unnest([temperatura_ar_c < -20 OR temperatura_ar_c > 50, umidade_relativa_pct < 0 OR umidade_relativa_pct > 100,
                precipitacao_total_mm < 0, vento_velocidade_ms < 0, temperatura_min_c > temperatura_max_c]) AS is_broken
    FROM weather_current)
WHERE is_broken
