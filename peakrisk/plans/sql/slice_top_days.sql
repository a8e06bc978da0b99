-- uses: slice_days
SELECT slice_id,
    row_number() OVER (PARTITION BY slice_id ORDER BY risk_score DESC, carga_maxima_mwmed DESC, data_referencia)::INT
        AS rank_no,
    data_referencia, area_carga, risk_score, nivel_risco, COLUMNS('^(carga|temperatura)_(media|max)'), qtd_estacoes
FROM slice_days QUALIFY rank_no <= 20
