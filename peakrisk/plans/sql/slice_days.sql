-- uses: critical_days
SELECT slice_id, critical_days.*
FROM report_slices JOIN critical_days USING (area_carga)
WHERE list_contains(meses, mes) AND list_contains(niveis, nivel_risco)
