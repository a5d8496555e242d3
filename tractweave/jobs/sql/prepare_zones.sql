SELECT zone_fid,
    format('{:0>2}{:0>3}{:0>4}{:0>4}', cve_ent, cve_mun, cve_loc, z.cve_ageb) AS cvegeo,
    format('{:0>4}', z.cve_ageb) AS cve_ageb,
    area AS ageb_area_total, min_x, min_y, max_x, max_y
FROM zone_polygons z
LEFT JOIN polygon_measures ON layer_name = 'zone' AND fid = zone_fid
