-- uses: load_file_audit, weather_file_audit
SELECT job, count(status) AS files_found, count(*) FILTER (status = 'processed') AS files_processed,
    count(*) FILTER (status <> 'processed') AS files_skipped, coalesce(sum(COLUMNS('^rows_')), 0)::BIGINT
FROM (VALUES ('load'), ('weather')) jobs(job)
LEFT JOIN (
    SELECT 'load' AS job, * FROM load_file_audit WHERE status <> 'ignored'
    UNION ALL BY NAME SELECT 'weather' AS job, * FROM weather_file_audit) USING (job)
GROUP BY job
