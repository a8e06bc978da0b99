-- uses: demand_weather_daily
WITH limits AS (
    SELECT area_carga,
        list_sort(list(carga_media_mwmed))[(95 * count(*) + 99) // 100] AS p95_carga_media_mwmed,
        list_sort(list(carga_maxima_mwmed))[(95 * count(*) + 99) // 100] AS p95_carga_maxima_mwmed,
        list_sort(list(amplitude_carga_mwmed))[(90 * count(*) + 99) // 100] AS p90_amplitude_carga_mwmed,
        list_sort(list(temperatura_media_c))[(90 * count(*) + 99) // 100] AS p90_temperatura_media_c,
        list_sort(list(temperatura_max_observada_c))[(90 * count(*) + 99) // 100] AS p90_temperatura_max_c
    FROM demand_weather_daily GROUP BY area_carga)
SELECT area_carga, data_referencia, COLUMNS('^qtd_'), COLUMNS('^(carga_m|amplitude)'),
    COLUMNS('^(temperatura|umidade|precipitacao|radiacao|vento)_'), COLUMNS('^p9'),
    (carga_media_mwmed >= p95_carga_media_mwmed - 1e-8)::INT AS flag_carga_media_alta,
    (carga_maxima_mwmed >= p95_carga_maxima_mwmed - 1e-8)::INT AS flag_pico_carga_alto,
    (amplitude_carga_mwmed >= p90_amplitude_carga_mwmed - 1e-8)::INT AS flag_amplitude_alta,
    (temperatura_media_c >= p90_temperatura_media_c - 1e-8)::INT AS flag_temperatura_media_alta,
    (temperatura_max_observada_c >= p90_temperatura_max_c - 1e-8)::INT AS flag_temperatura_maxima_alta,
    list_dot_product([25, 20, 10, 20, 15, 10], [flag_carga_media_alta, flag_pico_carga_alto, flag_amplitude_alta,
        flag_temperatura_media_alta, flag_temperatura_maxima_alta,
        flag_pico_carga_alto * flag_temperatura_maxima_alta])::INT AS risk_score,
    if(risk_score < 40, 'BAIXO', if(risk_score < 70, 'MEDIO', 'ALTO')) AS nivel_risco, ano, mes
FROM demand_weather_daily JOIN limits USING (area_carga)
