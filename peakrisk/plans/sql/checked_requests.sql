SELECT *,
    CASE WHEN area IS NULL THEN 'no_area' WHEN first_day IS NULL THEN 'bad_start_date'
         WHEN last_day IS NULL THEN 'bad_end_date' WHEN first_day > last_day THEN 'start_after_end' END AS reason
FROM (
    SELECT * REPLACE (timezone('UTC', requested_at) AS requested_at),
        CASE WHEN dat_inicio SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(dat_inicio AS DATE) END AS first_day,
        CASE WHEN dat_fim SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(dat_fim AS DATE) END AS last_day
    FROM load_requests)
