-- uses: load_elements
WITH texts AS (
    SELECT source_file, record_no,
        CASE WHEN json_type(element, '$.cod_areacarga') = 'VARCHAR' THEN element ->> '$.cod_areacarga' END
            AS area_carga,
        regexp_extract(element ->> '$.dat_referencia', '^\d{4}-\d\d-\d\d$') AS day_text,
        regexp_extract(element ->> '$.din_referenciautc',
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?$') AS instant_text,
        element ->> '$.val_cargaglobal' AS carga_global_mwmed,
        element ->> '$.val_cargaglobalsmmg' AS carga_global_sem_mmgd_mwmed,
        element ->> '$.val_cargammgd' AS carga_mmgd_mwmed,
        element ->> '$.val_cargaglobalcons' AS carga_global_consistida_mwmed,
        element ->> '$.val_consistencia' AS consistencia_mwmed,
        element ->> '$.val_cargasupervisionada' AS carga_supervisionada_mwmed,
        element ->> '$.val_carganaosupervisionada' AS carga_nao_supervisionada_mwmed,
        list_filter(string_split(source_file, '/'), lambda s: s ^@ 'ingestion_timestamp=')[1][21:] AS stamp
    FROM load_elements)
SELECT source_file, record_no, area_carga, try_cast(day_text AS DATE) AS data_referencia,
    timezone('UTC', try_cast(regexp_replace(instant_text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)) AS referencia_utc,
    nullif(nullif(try_cast(regexp_extract(COLUMNS('_mwmed$'),
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE),
    CASE WHEN stamp SIMILAR TO '\d{4}-\d\d-\d\dT\d\d-\d\d-\d\dZ'
        THEN try_strptime(stamp, '%Y-%m-%dT%H-%M-%SZ') END AS data_ingestao_utc
FROM texts
