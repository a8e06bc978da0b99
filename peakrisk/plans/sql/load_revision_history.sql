-- uses: valid_load
WITH ingestions AS (
    SELECT * FROM valid_load WHERE data_ingestao_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY area_carga, referencia_utc, data_ingestao_utc ORDER BY source_file DESC, record_no DESC) = 1),
openers AS (
    SELECT *, row_number() OVER w AS seq, count(*) OVER (PARTITION BY area_carga, referencia_utc) AS total
    FROM ingestions WINDOW w AS (PARTITION BY area_carga, referencia_utc ORDER BY data_ingestao_utc)
    QUALIFY carga_global_mwmed IS DISTINCT FROM lag(carga_global_mwmed) OVER w)
SELECT area_carga, referencia_utc, (row_number() OVER w)::INT AS version_no, carga_global_mwmed,
    data_ingestao_utc AS valid_from, lead(data_ingestao_utc) OVER w AS valid_to,
    coalesce(lead(seq) OVER w, total + 1) - seq AS ingestion_count
FROM openers WINDOW w AS (PARTITION BY area_carga, referencia_utc ORDER BY seq)
