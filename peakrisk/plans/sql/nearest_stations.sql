-- uses: station_distances
SELECT codigo_estacao,
    row_number() OVER (PARTITION BY codigo_estacao ORDER BY distance_m, neighbour_code)::INT AS rank_no,
    neighbour_code, distance_m
FROM station_distances WHERE neighbour_code <> codigo_estacao QUALIFY rank_no <= 3
