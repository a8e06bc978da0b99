-- uses: requested_days, load_silver
WITH lacking AS (
    SELECT area, day, 48 - count(referencia_utc) AS missing
    FROM (SELECT DISTINCT area, day FROM requested_days)
    LEFT JOIN load_silver ON area_carga = area AND data_referencia = day
    GROUP BY area, day HAVING missing > 0)
SELECT area, min(day) AS window_start, max(day) AS window_end, count(*)::INT AS day_count,
    sum(missing)::BIGINT AS missing_readings
FROM (SELECT *, day - (row_number() OVER (PARTITION BY area ORDER BY day))::INT AS streak FROM lacking)
GROUP BY area, streak, date_trunc('month', day)
