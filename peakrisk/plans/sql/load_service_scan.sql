-- uses: window_replies
SELECT area, window_start, window_end, record_no::INT AS record_no,
    CASE WHEN json_type(element, '$.cod_areacarga') = 'VARCHAR' THEN element ->> '$.cod_areacarga' END AS area_carga,
    try_cast(regexp_extract(element ->> '$.dat_referencia', '^\d{4}-\d\d-\d\d$') AS DATE) AS data_referencia,
    timezone('UTC', try_cast(regexp_replace(regexp_extract(element ->> '$.din_referenciautc',
        '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$'),
        '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)) AS referencia_utc,
    CASE WHEN isfinite(number) THEN number END AS carga_global_mwmed
FROM (
    SELECT *, try_cast(regexp_extract(element ->> '$.val_cargaglobal',
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS number
    FROM (SELECT area, window_start, window_end,
              unnest(json_extract(body, '$[*]')) AS element, unnest(range(1, record_count + 1)) AS record_no
          FROM window_replies WHERE status = 'landed'))
