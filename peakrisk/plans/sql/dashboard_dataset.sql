-- uses: critical_days
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(p9|flag_|ano$|mes$)')),
    list_position(['BAIXO', 'MEDIO', 'ALTO'], nivel_risco) AS nivel_ordem, ano, mes
FROM critical_days
