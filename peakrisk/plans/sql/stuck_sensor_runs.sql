-- uses: temperature_steps
SELECT codigo_estacao, min(data_hora_utc) AS start_utc, max(data_hora_utc) AS end_utc, temperatura_ar_c,
    count(*) AS row_count
FROM (
    SELECT *, sum(if(earlier_c = temperatura_ar_c AND data_hora_utc <= earlier_utc + INTERVAL 1 HOUR, 0, 1))
        OVER (PARTITION BY codigo_estacao ORDER BY data_hora_utc) AS run
    FROM temperature_steps)
GROUP BY codigo_estacao, run, temperatura_ar_c HAVING end_utc >= start_utc + INTERVAL 5 HOUR
