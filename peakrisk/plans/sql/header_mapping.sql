-- uses: station_cells
WITH headers AS (
    SELECT source_file, column_no,
        regexp_replace(translate(strip_accents(upper(cell)), 'ª²³¹º', 'a231o'), '[\s\v\x{85}\x{a0}]+', ' ', 'g')
            AS folded_header
    FROM station_cells WHERE line_no = 9),
filled AS (
    SELECT DISTINCT source_file, column_no, true AS is_filled
    FROM station_cells WHERE line_no > 9 AND cell NOT IN ('', 'NULL', 'null', '-9999')),
mapped AS (
    SELECT headers.*, coalesce(is_filled, false) AS has_values,
        (SELECT arg_min(target_column, rule_no) FROM header_rules
         WHERE contains(folded_header, coalesce(second_term, '')) AND CASE match_kind
             WHEN 'equals' THEN folded_header = term WHEN 'starts_with' THEN starts_with(folded_header, term)
             ELSE contains(folded_header, term) END) AS target_column
    FROM headers LEFT JOIN filled USING (source_file, column_no))
SELECT source_file, column_no, folded_header, target_column, has_values,
    target_column IS NOT NULL AND has_values
        AND row_number() OVER (PARTITION BY source_file, target_column, has_values ORDER BY column_no) = 1 AS is_used
FROM mapped
