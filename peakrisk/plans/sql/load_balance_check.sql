-- uses: load_current
SELECT area_carga, strftime(data_referencia, '%Y') AS ano, strftime(data_referencia, '%m') AS mes, check_name,
    count(difference) AS rows_checked, count(*) - count(difference) AS rows_skipped,
    count(*) FILTER (difference > 0.25) AS rows_failed,
    max(difference) FILTER (difference > 0.25) AS worst_difference_mwmed
FROM (
    SELECT area_carga, data_referencia, unnest(['solar', 'metered', 'adjusted']) AS check_name,
        abs(unnest([carga_global_mwmed - (carga_global_sem_mmgd_mwmed + carga_mmgd_mwmed),
                    carga_global_sem_mmgd_mwmed - (carga_supervisionada_mwmed + carga_nao_supervisionada_mwmed),
                    carga_global_consistida_mwmed - (carga_global_mwmed + consistencia_mwmed)])) AS difference
    FROM load_current)
GROUP BY ALL
