-- uses: valid_load
SELECT * FROM valid_load
QUALIFY row_number() OVER (
    PARTITION BY area_carga, referencia_utc
    ORDER BY data_ingestao_utc DESC NULLS FIRST, source_file DESC, record_no DESC) = 1
