-- uses: station_csv_scan, station_cells, header_mapping
WITH measures AS (
    FROM station_csv_scan UNPIVOT INCLUDE NULLS (
        number FOR measure IN (COLUMNS(* EXCLUDE (source_file, line_no, data_hora_utc))))),
texts AS (
    SELECT source_file, line_no, target_column AS measure, cell,
        cell IN ('', 'NULL', 'null') OR regexp_full_match(cell, '-9999([.,]0*)?') AS is_declared
    FROM station_cells JOIN header_mapping USING (source_file, column_no) WHERE is_used)
SELECT measure, count(number) AS cells_read, count(*) FILTER (is_declared) AS cells_declared_missing,
    count(*) FILTER (number IS NULL AND NOT is_declared) AS cells_unreadable, count(*) - count(cell) AS cells_absent,
    min(cell) FILTER (number IS NULL AND NOT is_declared) AS unreadable_example
FROM measures LEFT JOIN texts USING (source_file, line_no, measure) GROUP BY ALL
