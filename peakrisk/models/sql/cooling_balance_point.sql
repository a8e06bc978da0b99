-- uses: demand_weather_daily
WITH trials AS (
    SELECT area_carga, carga_media_mwmed AS y, base,
        greatest(round(temperatura_media_c::DECIMAL(18, 10), 6)::DOUBLE - base, 0) AS excess
    FROM (SELECT *, unnest(range(20, 65)) / 2 AS base FROM demand_weather_daily)),
fits AS (
    SELECT area_carga, count(*) AS qtd_dias, base AS balance_point_c, regr_intercept(y, excess) AS base_load_mwmed,
        regr_slope(y, excess) AS mwmed_per_degree, regr_r2(y, excess) AS r_squared
    FROM trials GROUP BY area_carga, base
    HAVING count(*) FILTER (excess > 0) >= 5 AND count(*) FILTER (excess = 0) >= 5 AND max(y) - min(y) > 1e-9
    QUALIFY r_squared >= max(r_squared) OVER (PARTITION BY area_carga) - 1e-9)
SELECT * FROM fits QUALIFY row_number() OVER (PARTITION BY area_carga ORDER BY balance_point_c) = 1
