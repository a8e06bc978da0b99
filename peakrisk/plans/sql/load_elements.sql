-- uses: load_file_status
SELECT file_path AS source_file, generate_subscripts(elements, 1)::INT AS record_no, unnest(elements) AS element
FROM (SELECT file_path, json_extract(body, '$[*]') AS elements FROM load_file_status WHERE status = 'processed')
