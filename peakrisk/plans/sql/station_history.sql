-- uses: weather_current
WITH openers AS (
    SELECT *, row_number() OVER w AS seq, count(*) OVER (PARTITION BY codigo_estacao) AS total
    FROM weather_current WHERE area_carga IS NOT NULL
    WINDOW w AS (PARTITION BY codigo_estacao ORDER BY data_hora_utc)
    QUALIFY (area_carga, uf, estacao_nome, latitude, longitude, altitude_m)
        IS DISTINCT FROM lag((area_carga, uf, estacao_nome, latitude, longitude, altitude_m)) OVER w)
SELECT codigo_estacao, (row_number() OVER w)::INT AS version_no,
    area_carga, uf, estacao_nome, latitude, longitude, altitude_m,
    data_hora_utc AS valid_from, lead(data_hora_utc) OVER w AS valid_to,
    coalesce(lead(seq) OVER w, total + 1) - seq AS row_count
FROM openers WINDOW w AS (PARTITION BY codigo_estacao ORDER BY seq)
