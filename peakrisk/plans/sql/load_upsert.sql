-- uses: load_current, early_load
SELECT area_carga, n.data_referencia, referencia_utc, n.carga_global_mwmed, n.data_ingestao_utc, n.source_file,
    CASE WHEN o.source_file IS NULL THEN 'inserted'
         WHEN (o.source_file, o.record_no) = (n.source_file, n.record_no) THEN 'kept' ELSE 'updated' END
             AS merge_action,
    o.carga_global_mwmed AS previous_load_mwmed
FROM load_current n LEFT JOIN early_load o USING (area_carga, referencia_utc)
