-- uses: month_windows, window_replies, checked_requests
SELECT w.request_id, w.area, w.window_start, w.window_end, status, record_count,
    CASE WHEN status = 'landed' THEN 'area=' || w.area || '/dat_inicio=' || w.window_start
        || '/dat_fim=' || w.window_end
        || '/ingestion_timestamp=' || strftime(requested_at, '%Y-%m-%dT%H-%M-%SZ') END AS folder
FROM month_windows w
JOIN window_replies USING (area, window_start, window_end)
JOIN checked_requests r ON r.request_id = w.request_id
