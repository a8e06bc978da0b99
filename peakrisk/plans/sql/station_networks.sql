-- uses: station_distances
WITH RECURSIVE reach(codigo_estacao, reached) AS (
    SELECT codigo_estacao, codigo_estacao FROM station_distances
    UNION
    SELECT r.codigo_estacao, d.neighbour_code
    FROM reach r JOIN station_distances d ON d.codigo_estacao = r.reached WHERE d.distance_m <= 20000)
SELECT codigo_estacao, min(reached) AS network_code, count(*) AS network_size FROM reach GROUP BY ALL
