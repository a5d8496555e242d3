SELECT unit_fid, cveut AS cve_unidad_territorial, nomut AS nombre_unidad_territorial, nomdt,
    area AS area_m2, min_x, min_y, max_x, max_y
FROM unit_polygons
LEFT JOIN polygon_measures ON layer_name = 'unit' AND fid = unit_fid
