SELECT file_path, ano, ingestion_stamp, octet_length(content) AS size_bytes,
    dense_rank() OVER (PARTITION BY ano ORDER BY ingestion_stamp DESC) AS age
FROM (
    SELECT *, unnest(regexp_extract('/' || file_path, '/ano=(\d{4})/ingestion_timestamp=([^/]*)/extracted/',
                                    ['ano', 'ingestion_stamp']))
    FROM station_files)
WHERE ano <> ''
QUALIFY right(file_path, 4) IN ('.CSV', '.csv')
