-- uses: valid_load, daily_demand
WITH standing AS (
    SELECT step, area_carga, data_referencia, source_file, record_no
    FROM valid_load JOIN range(1, 4) steps (step) ON step >= CASE
        WHEN data_ingestao_utc < TIMESTAMP '2025-01-01' THEN 1
        WHEN data_ingestao_utc < TIMESTAMP '2025-02-01' THEN 3 ELSE 2 END
    QUALIFY row_number() OVER (
        PARTITION BY step, area_carga, referencia_utc
        ORDER BY data_ingestao_utc DESC NULLS FIRST, source_file DESC, record_no DESC) = 1
),
carried AS (SELECT * REPLACE (step + 1 AS step) FROM standing WHERE step < 3)
SELECT days.*, qtd_medicoes AS silver_rows, last_delivery
FROM daily_demand days JOIN (
    SELECT area_carga, data_referencia, max(step)::INT AS last_delivery
    FROM ((FROM standing EXCEPT FROM carried) UNION ALL (FROM carried EXCEPT FROM standing))
    GROUP BY ALL) USING (area_carga, data_referencia)
