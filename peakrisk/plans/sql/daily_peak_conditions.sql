-- uses: load_temperature_asof
SELECT area_carga, data_referencia, referencia_utc AS peak_utc, carga_global_mwmed AS peak_mwmed,
    temperatura_c AS peak_temperatura_c, avg(carga_global_mwmed) OVER w / nullif(carga_global_mwmed, 0) AS load_factor
FROM load_temperature_asof WINDOW w AS (PARTITION BY area_carga, data_referencia)
QUALIFY row_number() OVER (w ORDER BY carga_global_mwmed DESC, referencia_utc) = 1
