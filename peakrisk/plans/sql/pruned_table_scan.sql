-- uses: weather_current
SELECT codigo_estacao, data_hora_utc, uf, temperatura_ar_c, '2025' AS ano, '01' AS mes
FROM weather_current WHERE area_carga = 'SECO' AND strftime(data_hora_utc, '%Y-%m') = '2025-01'
