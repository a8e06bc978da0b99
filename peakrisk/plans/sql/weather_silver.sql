-- uses: snapshot_lines
SELECT area_carga, regiao, uf, estacao_nome, codigo_estacao, latitude, longitude, altitude_m, data_hora_utc,
    data_hora_utc::DATE AS data_referencia, strftime(data_hora_utc, '%Y') AS ano, strftime(data_hora_utc, '%m') AS mes,
    COLUMNS('^(precipitacao|temperatura|umidade|radiacao|vento|pressao)_'), source_file
FROM snapshot_lines WHERE age = 1
QUALIFY row_number() OVER (PARTITION BY codigo_estacao, data_hora_utc ORDER BY source_file DESC, line_no DESC) = 1
