-- uses: daily_demand, day_types
WITH days AS (FROM daily_demand JOIN day_types USING (area_carga, data_referencia))
SELECT h.area_carga, h.data_referencia, h.carga_media_mwmed, count(o.carga_media_mwmed)::INT AS baseline_days,
    avg(o.carga_media_mwmed) AS baseline_mwmed, h.carga_media_mwmed / nullif(baseline_mwmed, 0) AS load_ratio
FROM (FROM days WHERE day_type = 'holiday') h
LEFT JOIN (FROM days WHERE day_type <> 'holiday') o
    ON o.area_carga = h.area_carga AND abs(o.data_referencia - h.data_referencia) IN (7, 14, 21, 28)
GROUP BY 1, 2, 3
