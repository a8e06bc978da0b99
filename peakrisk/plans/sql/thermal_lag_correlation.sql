-- uses: lagged_temperatures
SELECT area_carga, lag_days, count(*) AS pair_count,
    nullif(corr(carga_media_mwmed, degrees), 'nan'::DOUBLE) AS correlation
FROM lagged_temperatures GROUP BY ALL
