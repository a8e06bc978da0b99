-- uses: critical_days
SELECT area_carga, data_referencia, risk_score, nivel_risco, COLUMNS('^(carga|temperatura)_(media|max)')
FROM critical_days
