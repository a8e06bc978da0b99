-- uses: weather_current
SELECT area_carga, data_referencia, count(*) AS qtd_observacoes_horarias,
    count(DISTINCT codigo_estacao) AS qtd_estacoes,
    favg(temperatura_ar_c) AS temperatura_media_c, max(temperatura_ar_c) AS temperatura_max_observada_c,
    min(temperatura_ar_c) AS temperatura_min_observada_c,
    favg(COLUMNS('^temperatura_(max|min)_c$')) AS 'temperatura_\1_media_estacoes_c',
    favg(umidade_relativa_pct) AS umidade_media_pct, coalesce(fsum(precipitacao_total_mm), 0) AS precipitacao_total_mm,
    favg(radiacao_global_kj_m2) AS radiacao_media_kj_m2, favg(vento_velocidade_ms) AS vento_velocidade_media_ms,
    strftime(data_referencia, '%Y') AS ano, strftime(data_referencia, '%m') AS mes
FROM (SELECT *, data_hora_utc::DATE AS data_referencia FROM weather_current)
WHERE area_carga IS NOT NULL AND temperatura_ar_c IS NOT NULL
GROUP BY area_carga, data_referencia
