-- uses: daily_demand, daily_weather
SELECT area_carga, data_referencia, qtd_medicoes AS qtd_medicoes_demanda,
    COLUMNS('^(carga_(media|minima|maxima)|amplitude_carga)_mwmed$'),
    qtd_observacoes_horarias AS qtd_observacoes_clima, qtd_estacoes,
    COLUMNS('^(temperatura_media|temperatura_m.._observada|umidade|precipitacao|radiacao|vento)_'),
    CASE WHEN abs(temperatura_media_c) > 1e-12 THEN carga_media_mwmed / temperatura_media_c END AS carga_por_grau_mwmed,
    ano, mes
FROM daily_demand JOIN daily_weather USING (area_carga, data_referencia, ano, mes)
