-- uses: latest_snapshot_files, station_lines, station_preambles, timed_station_files, station_csv_scan, weather_silver
WITH files AS (
    SELECT file_path, codigo_estacao,
        CASE WHEN file_path NOT IN (SELECT source_file FROM station_lines WHERE line_no = 9) THEN 'too_short'
             WHEN area_carga IS NULL THEN 'bad_state'
             WHEN file_path NOT IN (FROM timed_station_files) THEN 'no_time_columns' END AS skipped
    FROM latest_snapshot_files LEFT JOIN station_preambles ON source_file = file_path),
counted AS (
    SELECT file_path, skipped, count(line_no) AS rows_read,
        count(line_no) FILTER (data_hora_utc IS NULL OR codigo_estacao IS NULL) AS rows_rejected,
        (SELECT count(*) FROM weather_silver w WHERE w.source_file = file_path) AS rows_kept
    FROM files LEFT JOIN station_csv_scan ON source_file = if(skipped IS NULL, file_path, NULL)
    GROUP BY file_path, skipped)
SELECT file_path, coalesce(skipped, if(rows_read = rows_rejected, 'no_valid_rows', 'processed')) AS status,
    rows_read, rows_rejected, rows_read - rows_rejected - rows_kept AS rows_superseded, rows_kept
FROM counted
