-- uses: checked_requests
SELECT request_id, upper(area) AS area, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS day
FROM checked_requests WHERE reason IS NULL
