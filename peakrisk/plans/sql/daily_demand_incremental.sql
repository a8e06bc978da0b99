-- uses: load_current, early_load
WITH versions AS (
    SELECT is_final, area_carga, data_referencia, list_sort(list(source_file || '#' || record_no)) AS winners,
        count(*) AS qtd_medicoes, avg(carga_global_mwmed) AS carga_media_mwmed,
        max(carga_global_mwmed) AS carga_maxima_mwmed
    FROM (SELECT true AS is_final, * FROM load_current UNION ALL SELECT false, * FROM early_load) GROUP BY ALL)
SELECT area_carga, data_referencia,
    CASE WHEN o.winners IS NULL THEN 'inserted' WHEN n.winners IS NULL THEN 'deleted' ELSE 'updated' END
        AS merge_action,
    o.carga_media_mwmed AS previous_carga_media_mwmed, n.qtd_medicoes, n.carga_media_mwmed, n.carga_maxima_mwmed
FROM (FROM versions WHERE NOT is_final) o FULL JOIN (FROM versions WHERE is_final) n USING (area_carga, data_referencia)
WHERE o.winners IS DISTINCT FROM n.winners
