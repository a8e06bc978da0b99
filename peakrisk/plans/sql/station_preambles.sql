-- uses: station_cells
WITH entries AS (
    SELECT source_file, line_no, v.cell AS text,
        trim(regexp_replace(strip_accents(upper(replace(k.cell, ':', ''))), '[\s\v\x{85}\x{a0}]+', ' ', 'g')) AS label,
        try_cast(regexp_extract(replace(v.cell, ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            AS number
    FROM station_cells k JOIN station_cells v USING (source_file, line_no)
    WHERE line_no <= 8 AND k.column_no = 1 AND v.column_no = 2),
stations AS (
    SELECT source_file,
        last(text ORDER BY line_no) FILTER (label = 'REGIAO') AS regiao,
        last(text ORDER BY line_no) FILTER (label = 'UF') AS uf,
        last(text ORDER BY line_no) FILTER (label = 'ESTACAO') AS estacao_nome,
        last(text ORDER BY line_no) FILTER (label IN ('CODIGO WMO', 'CODIGO (WMO)')) AS codigo_estacao,
        last(number ORDER BY line_no) FILTER (label = 'LATITUDE') AS latitude,
        last(number ORDER BY line_no) FILTER (label = 'LONGITUDE') AS longitude,
        last(number ORDER BY line_no) FILTER (label = 'ALTITUDE') AS altitude_m
    FROM (SELECT DISTINCT source_file FROM station_cells WHERE line_no = 8) LEFT JOIN entries USING (source_file)
    GROUP BY source_file)
SELECT stations.*, area_carga FROM stations LEFT JOIN state_areas USING (uf)
