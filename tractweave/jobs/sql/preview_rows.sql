SELECT unit_fid, cveut, nomut, nomdt, crs FROM unit_polygons ORDER BY unit_fid LIMIT 3
