-- uses: daily_demand
SELECT area_carga, data_referencia,
    CASE WHEN EXISTS (FROM holidays h WHERE holiday_date = data_referencia
                      AND coalesce(h.area_carga, d.area_carga) = d.area_carga) THEN 'holiday'
         WHEN isodow(data_referencia) > 5 THEN 'weekend' ELSE 'workday' END AS day_type
FROM daily_demand d
