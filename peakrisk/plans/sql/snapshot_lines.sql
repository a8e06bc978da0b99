-- uses: station_csv_scan, station_preambles, snapshot_files
SELECT p.*, s.* EXCLUDE (source_file), f.ano AS snapshot_year, f.age
FROM station_csv_scan s JOIN station_preambles p USING (source_file) JOIN snapshot_files f ON f.file_path = source_file
WHERE area_carga IS NOT NULL AND codigo_estacao IS NOT NULL AND data_hora_utc IS NOT NULL
