WITH instants AS (
    SELECT DISTINCT codigo_estacao, timezone('UTC', data_hora_utc) AS instant
    FROM weather_readings WHERE codigo_estacao IS NOT NULL AND data_hora_utc IS NOT NULL),
steps AS (
    SELECT *,
        instant > lag(instant) OVER (PARTITION BY codigo_estacao ORDER BY instant) + INTERVAL 3 HOUR AS after_outage
    FROM instants)
SELECT codigo_estacao, min(instant) AS start_utc, max(instant) AS end_utc, count(*) AS instant_count
FROM (SELECT *, sum(if(after_outage, 1, 0)) OVER (PARTITION BY codigo_estacao ORDER BY instant) AS outages FROM steps)
GROUP BY codigo_estacao, outages
