-- uses: header_mapping
SELECT source_file FROM header_mapping
WHERE is_used AND target_column IN ('data_medicao', 'hora_utc') GROUP BY source_file HAVING count(*) = 2
