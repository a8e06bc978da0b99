-- uses: load_current
SELECT area_carga, lag(referencia_utc) OVER (PARTITION BY area_carga ORDER BY referencia_utc) AS last_before_utc,
    referencia_utc AS first_after_utc,
    ceil(epoch(first_after_utc - last_before_utc) / 1800)::BIGINT - 1 AS missing_slots
FROM load_current QUALIFY missing_slots > 0
