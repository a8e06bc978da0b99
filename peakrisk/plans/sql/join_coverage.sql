-- uses: daily_demand, daily_weather
SELECT area_carga, ano, mes, count(qtd_medicoes + qtd_estacoes) AS days_both,
    count(*) - count(qtd_estacoes) AS days_load_only, count(*) - count(qtd_medicoes) AS days_weather_only,
    min(data_referencia) FILTER (qtd_medicoes + qtd_estacoes IS NULL) AS first_unmatched_day
FROM daily_demand FULL JOIN daily_weather USING (area_carga, data_referencia, ano, mes) GROUP BY ALL
