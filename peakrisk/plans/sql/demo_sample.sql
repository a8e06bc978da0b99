-- uses: critical_days
SELECT area_carga, data_referencia, risk_score, nivel_risco, carga_media_mwmed, temperatura_media_c,
    count(*) OVER (PARTITION BY area_carga, nivel_risco) AS stratum_days
FROM critical_days
QUALIFY row_number() OVER (PARTITION BY area_carga, nivel_risco ORDER BY sha256(area_carga || '|' || data_referencia))
    <= (stratum_days + 9) // 10
