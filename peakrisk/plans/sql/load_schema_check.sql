-- uses: load_elements
WITH objects AS (SELECT * FROM load_elements WHERE json_type(element) = 'OBJECT'),
mentions AS (SELECT source_file, element, unnest(list_distinct(json_keys(element))) AS field_name FROM objects),
known AS (
    SELECT unnest(['cod_areacarga', 'dat_referencia', 'din_referenciautc', 'val_cargaglobal']) AS field_name,
        'required' AS role
    UNION ALL
    SELECT unnest(['val_cargaglobalsmmg', 'val_cargammgd', 'val_cargaglobalcons', 'val_consistencia',
                   'val_cargasupervisionada', 'val_carganaosupervisionada']), 'optional')
SELECT field_name, coalesce(any_value(role), 'extra') AS field_role, count(source_file) AS records_present,
    count(*) FILTER (json_type(element, '$."' || field_name || '"') = 'NULL') AS records_null,
    (SELECT count(*) FROM objects) - count(source_file) AS records_absent, count(DISTINCT source_file) AS files_present
FROM mentions FULL JOIN known USING (field_name) GROUP BY field_name
