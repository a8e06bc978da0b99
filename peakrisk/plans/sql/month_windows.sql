-- uses: requested_days
SELECT request_id, area, min(day) AS window_start, max(day) AS window_end
FROM requested_days GROUP BY request_id, area, date_trunc('month', day)
