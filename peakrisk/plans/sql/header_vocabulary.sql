-- uses: header_mapping
SELECT folded_header, target_column, count(*) AS column_count, count(*) FILTER (has_values) AS columns_with_values,
    count(*) FILTER (is_used) AS columns_used, min(source_file) AS example_file
FROM header_mapping GROUP BY ALL
