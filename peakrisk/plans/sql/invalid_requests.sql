-- uses: checked_requests
SELECT request_id, area, dat_inicio, dat_fim, requested_at, reason FROM checked_requests WHERE reason IS NOT NULL
