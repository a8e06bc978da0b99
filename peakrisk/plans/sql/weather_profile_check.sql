-- uses: daily_weather
SELECT area_carga, count(*) AS qtd_dias, min(data_referencia) AS inicio, max(data_referencia) AS fim,
    favg(temperatura_media_c) AS temperatura_media_c, max(temperatura_max_observada_c) AS maior_temperatura_observada_c,
    favg(umidade_media_pct) AS umidade_media_pct, fsum(precipitacao_total_mm) AS precipitacao_total_mm,
    sum(qtd_estacoes) / count(*) AS media_estacoes_por_dia
FROM daily_weather GROUP BY ALL
