-- uses: demand_weather_daily
WITH limits AS (
    SELECT d.area_carga, d.data_referencia, count(h.area_carga)::INT AS history_days,
        list_sort(list(h.carga_media_mwmed))[(95 * history_days + 99) // 100] AS p95_carga_media_mwmed,
        list_sort(list(h.carga_maxima_mwmed))[(95 * history_days + 99) // 100] AS p95_carga_maxima_mwmed,
        list_sort(list(h.amplitude_carga_mwmed))[(90 * history_days + 99) // 100] AS p90_amplitude_carga_mwmed,
        list_sort(list(h.temperatura_media_c))[(90 * history_days + 99) // 100] AS p90_temperatura_media_c,
        list_sort(list(h.temperatura_max_observada_c))[(90 * history_days + 99) // 100] AS p90_temperatura_max_c
    FROM demand_weather_daily d LEFT JOIN demand_weather_daily h
        ON h.area_carga = d.area_carga AND h.data_referencia BETWEEN d.data_referencia - 365 AND d.data_referencia - 1
    GROUP BY 1, 2)
SELECT limits.*,
    if(carga_media_mwmed >= p95_carga_media_mwmed - 1e-8, 25, 0)
        + if(amplitude_carga_mwmed >= p90_amplitude_carga_mwmed - 1e-8, 10, 0)
        + if(temperatura_media_c >= p90_temperatura_media_c - 1e-8, 20, 0)
        + if(carga_maxima_mwmed >= p95_carga_maxima_mwmed - 1e-8,
             if(temperatura_max_observada_c >= p90_temperatura_max_c - 1e-8, 45, 20),
             if(temperatura_max_observada_c >= p90_temperatura_max_c - 1e-8, 15, 0)) AS risk_score,
    if(risk_score < 40, 'BAIXO', if(risk_score < 70, 'MEDIO', 'ALTO')) AS nivel_risco
FROM limits JOIN demand_weather_daily USING (area_carga, data_referencia)
