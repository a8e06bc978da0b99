WITH files AS (
    SELECT 'load' AS feed, file_path, strlen(body) AS size FROM load_files
    UNION ALL SELECT 'weather', file_path, octet_length(content) FROM station_files),
stamped AS (
    SELECT *, list_filter(string_split(file_path, '/'), lambda s: s ^@ 'ingestion_timestamp=')[1][21:] AS stamp,
        CASE WHEN stamp SIMILAR TO '\d{4}-\d\d-\d\dT\d\d-\d\d-\d\dZ'
            THEN try_strptime(stamp, '%Y-%m-%dT%H-%M-%SZ') END AS ingested
    FROM files)
SELECT feed, ingested::DATE AS ingestion_day, count(DISTINCT ingested) AS ingestion_count, count(*) AS file_count,
    count(*) FILTER (size = 0) AS empty_files, sum(size)::BIGINT AS size_bytes
FROM stamped GROUP BY ALL
