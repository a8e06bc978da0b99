-- uses: critical_days
SELECT row_number() OVER (ORDER BY risk_score DESC, carga_maxima_mwmed DESC, area_carga, data_referencia)::INT
    AS rank_no,
    data_referencia, area_carga, risk_score, nivel_risco, COLUMNS('^(carga|temperatura)_(media|max)')
FROM critical_days QUALIFY rank_no <= 20
