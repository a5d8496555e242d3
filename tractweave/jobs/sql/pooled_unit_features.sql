-- The final table under either `business_key`.
SELECT unit_fid, cve_unidad_territorial, nomut AS nombre_unidad_territorial, m.* EXCLUDE (cve_unidad_territorial) REPLACE (
    round_even(pob_total, 0) AS pob_total,
    round_even(escolaridad_promedio * 100, 0) / 100 AS escolaridad_promedio,
    round_even(porc_viv_con_internet * 100, 0) / 100 AS porc_viv_con_internet)
FROM unit_polygons
JOIN pooled_unit_measures m ON cve_unidad_territorial = cveut
