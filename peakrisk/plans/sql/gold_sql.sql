-- uses: load_current, weather_current, daily_demand, daily_weather, demand_weather_daily, critical_days
SELECT area AS area_carga,
    (SELECT count(*) FROM load_current WHERE area_carga = area) AS load_rows,
    (SELECT count(*) FROM weather_current WHERE coalesce(area_carga, '') = area) AS weather_rows,
    (SELECT count(temperatura_ar_c) FROM weather_current WHERE coalesce(area_carga, '') = area) AS temperature_rows,
    (SELECT count(*) FROM daily_demand WHERE area_carga = area) AS demand_days,
    (SELECT count(*) FROM daily_weather WHERE area_carga = area) AS weather_days,
    (SELECT count(*) FROM demand_weather_daily WHERE area_carga = area) AS joined_days,
    (SELECT count(*) FROM critical_days WHERE area_carga = area) AS scored_days,
    (SELECT coalesce(sum(qtd_medicoes), 0)::BIGINT FROM daily_demand WHERE area_carga = area) AS qtd_medicoes,
    (SELECT coalesce(sum(qtd_observacoes_horarias), 0)::BIGINT FROM daily_weather WHERE area_carga = area)
        AS qtd_observacoes_horarias
FROM (SELECT area_carga AS area FROM load_current UNION SELECT coalesce(area_carga, '') FROM weather_current)
