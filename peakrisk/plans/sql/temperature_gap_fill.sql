-- uses: temperature_steps
SELECT codigo_estacao, data_hora_utc AS hour_utc, temperatura_ar_c, false AS is_filled
FROM temperature_steps WHERE data_hora_utc = date_trunc('hour', data_hora_utc)
UNION ALL
SELECT codigo_estacao, hour_utc,
    earlier_c + (temperatura_ar_c - earlier_c) * epoch(hour_utc - earlier_utc) / epoch(data_hora_utc - earlier_utc),
    true
FROM (SELECT *, unnest(generate_series(date_trunc('hour', earlier_utc), data_hora_utc, INTERVAL 1 HOUR)) AS hour_utc
      FROM temperature_steps WHERE data_hora_utc <= earlier_utc + INTERVAL 6 HOUR)
WHERE hour_utc > earlier_utc AND hour_utc < data_hora_utc
