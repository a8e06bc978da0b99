-- uses: daily_demand, daily_weather, demand_weather_daily, critical_days
SELECT table_name, ano, mes, count(*) AS row_count, count(DISTINCT area_carga) AS area_count,
    min(data_referencia) AS first_day, max(data_referencia) AS last_day
FROM (
    SELECT 'demanda_diaria_area' AS table_name, * FROM daily_demand
    UNION ALL BY NAME SELECT 'clima_diario_area' AS table_name, * FROM daily_weather
    UNION ALL BY NAME SELECT 'demanda_clima_diaria' AS table_name, * FROM demand_weather_daily
    UNION ALL BY NAME SELECT 'dias_criticos_demanda_clima' AS table_name, * FROM critical_days)
GROUP BY ALL
