SELECT *, round(figure, 6) AS compared
FROM (
    SELECT * FROM unit_values WHERE measure_name IN ('densidad_negocios', 'tasa_delitos_km2', 'escolaridad_promedio')
    UNION ALL
    SELECT unit_fid, cve_unidad_territorial, 'indice_equilibrio', indice_equilibrio FROM balance_index
)
