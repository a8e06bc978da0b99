-- uses: load_current, day_types
SELECT area_carga, day_type, (hour(referencia_utc) * 2 + minute(referencia_utc) // 30)::INT AS slot_no,
    count(*) AS reading_count, avg(carga_global_mwmed) AS mean_load_mwmed,
    list_sort(list(carga_global_mwmed))[(count(*) + 9) // 10] AS p10_load_mwmed,
    list_sort(list(carga_global_mwmed))[(9 * count(*) + 9) // 10] AS p90_load_mwmed
FROM load_current JOIN day_types USING (area_carga, data_referencia) GROUP BY 1, 2, 3
