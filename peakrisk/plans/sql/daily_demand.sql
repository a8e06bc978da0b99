-- uses: load_current
SELECT area_carga, data_referencia, count(*) AS qtd_medicoes,
    min(referencia_utc) AS primeira_medicao_utc, max(referencia_utc) AS ultima_medicao_utc,
    favg(carga_global_mwmed) AS carga_media_mwmed, min(carga_global_mwmed) AS carga_minima_mwmed,
    max(carga_global_mwmed) AS carga_maxima_mwmed, carga_maxima_mwmed - carga_minima_mwmed AS amplitude_carga_mwmed,
    favg(COLUMNS('^carga_(mmgd|supervisionada|nao_supervisionada)_mwmed$')) AS 'carga_\1_media_mwmed',
    strftime(data_referencia, '%Y') AS ano, strftime(data_referencia, '%m') AS mes
FROM load_current GROUP BY area_carga, data_referencia
