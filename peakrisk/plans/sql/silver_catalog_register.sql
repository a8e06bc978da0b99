-- uses: load_current, weather_current
SELECT 'carga_verificada' AS table_name,
    concat('area_carga=', area_carga, strftime(referencia_utc, '/ano=%Y/mes=%m')) AS partition_path,
    count(*) AS row_count
FROM load_current GROUP BY ALL
UNION ALL
SELECT 'observacoes_horarias', concat('area_carga=', area_carga, '/uf=', uf, strftime(data_hora_utc, '/ano=%Y/mes=%m')),
    count(*)
FROM weather_current GROUP BY ALL
