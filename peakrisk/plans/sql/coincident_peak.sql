-- uses: load_current
WITH readings AS (SELECT *, strftime(referencia_utc, '%Y') AS ano, strftime(referencia_utc, '%m') AS mes
    FROM load_current),
peaks AS (
    SELECT ano, mes, referencia_utc AS peak_utc, round(sum(carga_global_mwmed), 3) AS grid_peak_mwmed
    FROM readings GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY ano, mes ORDER BY grid_peak_mwmed DESC, peak_utc) = 1)
SELECT area_carga, ano, mes, peak_utc, grid_peak_mwmed,
    max(carga_global_mwmed) FILTER (referencia_utc = peak_utc) AS load_at_peak_mwmed,
    max(carga_global_mwmed) AS own_peak_mwmed, load_at_peak_mwmed / nullif(own_peak_mwmed, 0) AS coincidence_factor
FROM readings JOIN peaks USING (ano, mes) GROUP BY 1, 2, 3, 4, 5
