-- uses: valid_load
SELECT * FROM valid_load
WHERE data_ingestao_utc < TIMESTAMP '2025-01-01'
QUALIFY row_number() OVER (
    PARTITION BY area_carga, referencia_utc ORDER BY data_ingestao_utc DESC, source_file DESC, record_no DESC) = 1
