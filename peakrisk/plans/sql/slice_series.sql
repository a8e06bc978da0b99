-- uses: slice_days
SELECT slice_id, area_carga, data_referencia, carga_media_mwmed, temperatura_media_c, risk_score, nivel_risco
FROM slice_days
