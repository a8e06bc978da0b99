-- uses: weather_current
WITH places AS (
    SELECT codigo_estacao, radians(latitude) AS phi, radians(longitude) AS lam
    FROM weather_current WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY codigo_estacao ORDER BY data_hora_utc DESC) = 1)
SELECT a.codigo_estacao, b.codigo_estacao AS neighbour_code,
    round(2 * 6371000 * asin(least(1, sqrt(
        sin((b.phi - a.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((b.lam - a.lam) / 2) ^ 2))))::BIGINT AS distance_m
FROM places a JOIN places b ON b.phi BETWEEN a.phi - 0.01 AND a.phi + 0.01
WHERE distance_m <= 50000
