-- uses: dashboard_dataset
SELECT dimension, scope, choice, row_number() OVER (PARTITION BY dimension, scope ORDER BY sort_key)::INT AS sort_no
FROM (
    SELECT 'area' AS dimension, '' AS scope, area_carga AS choice, area_carga AS sort_key FROM dashboard_dataset
    UNION SELECT 'month', area_carga, mes, mes FROM dashboard_dataset
    UNION SELECT 'level', '', nivel_risco, nivel_ordem::VARCHAR FROM dashboard_dataset)
