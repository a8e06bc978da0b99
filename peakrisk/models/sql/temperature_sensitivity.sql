-- uses: demand_weather_daily, day_types
WITH moments AS (
    SELECT area_carga, count(*) AS qtd_dias, avg(t) AS mt, avg(r) AS mr, avg(y) AS my,
        var_pop(t) AS tt, var_pop(r) AS rr, var_pop(y) AS yy,
        covar_pop(t, r) AS tr, covar_pop(t, y) AS ty, covar_pop(r, y) AS ry,
        count(*) >= 10 AND count(DISTINCT r) = 2 AND count(DISTINCT (r, round(t, 9))) > 2 AS is_unique
    FROM (SELECT area_carga, temperatura_media_c AS t, (day_type <> 'workday')::INT AS r, carga_media_mwmed AS y
          FROM demand_weather_daily JOIN day_types USING (area_carga, data_referencia))
    GROUP BY area_carga),
solved AS (
    SELECT *, CASE WHEN is_unique THEN tt * rr - tr * tr END AS determinant,
        (ty * rr - ry * tr) / determinant AS per_degree, (ry * tt - ty * tr) / determinant AS rest
    FROM moments)
SELECT area_carga, qtd_dias, my - per_degree * mt - rest * mr AS intercept_mwmed, per_degree AS mwmed_per_degree,
    rest AS rest_day_mwmed, (per_degree * ty + rest * ry) / nullif(yy, 0) AS r_squared
FROM solved
