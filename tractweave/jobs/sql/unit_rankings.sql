SELECT measure_name AS ranked_by,
    CAST(row_number() OVER (PARTITION BY measure_name ORDER BY round(figure, 6) DESC, unit_fid) AS INT) AS rank_no,
    unit_fid, nombre_unidad_territorial, pob_total, num_negocios, tasa_delitos_km2
FROM unit_values
JOIN build_unit_features USING (unit_fid)
WHERE measure_name IN ('pob_total', 'num_negocios', 'tasa_delitos_km2')
QUALIFY rank_no <= 5
