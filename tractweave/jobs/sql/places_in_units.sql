SELECT longitud, latitud, unit_fid, cveut AS cve_unidad_territorial
FROM located_places
JOIN unit_polygons ON unit_fid = fid
WHERE layer_name = 'unit' AND cveut IS NOT NULL
