-- uses: month_windows
SELECT area, window_start, window_end, body,
    CASE WHEN http_status < 400 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)::BIGINT END END AS record_count,
    CASE WHEN response_id IS NULL THEN 'no_reply' WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
         WHEN record_count IS NULL THEN 'not_list' WHEN record_count = 0 THEN 'empty' ELSE 'landed' END AS status
FROM (SELECT DISTINCT area, window_start, window_end FROM month_windows)
LEFT JOIN load_responses
    ON cod_areacarga = area AND dat_inicio = window_start::VARCHAR AND dat_fim = window_end::VARCHAR
QUALIFY row_number() OVER (PARTITION BY area, window_start, window_end ORDER BY response_id DESC) = 1
