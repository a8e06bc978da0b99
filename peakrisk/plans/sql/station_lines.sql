WITH texts AS (
    SELECT file_path AS source_file,
        array_to_string(list_transform(regexp_extract_all(hex(content), '..'), lambda b: chr(('0x' || b)::INT)), '')
            AS text
    FROM station_files WHERE right(file_path, 4) IN ('.CSV', '.csv') AND octet_length(content) > 0),
split AS (SELECT source_file, regexp_split_to_array(regexp_replace(text, '\r?\n$', ''), '\r?\n') AS lines FROM texts)
SELECT source_file, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM split
