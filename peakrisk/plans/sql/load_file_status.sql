SELECT file_path, body,
    CASE WHEN string_split(file_path, '/')[-1] <> 'data.json' THEN 'ignored'
         WHEN NOT json_valid(body) THEN 'not_list' WHEN json_type(body) <> 'ARRAY' THEN 'not_list'
         WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'processed' END AS status
FROM load_files
