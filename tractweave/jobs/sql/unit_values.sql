-- The final table with one row per unit and descriptive measure.
SELECT unit_fid, cve_unidad_territorial, measure_name, figure
FROM (
    UNPIVOT build_unit_features
    ON pob_total, escolaridad_promedio, porc_viv_con_internet, num_negocios, indice_diversidad,
        densidad_negocios, densidad_diversidad, tasa_delitos_km2
    INTO NAME measure_name VALUE figure
)
