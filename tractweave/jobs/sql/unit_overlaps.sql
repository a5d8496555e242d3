SELECT a.unit_fid AS unit_fid_a, b.unit_fid AS unit_fid_b, shared AS overlap_m2,
    shared / least(unit_area, other_area) AS share_of_smaller, coalesce(a.cveut = b.cveut, false) AS same_key
FROM shared_areas s
JOIN unit_polygons a ON a.unit_fid = s.unit_fid
JOIN unit_polygons b ON b.unit_fid = s.fid
WHERE layer_name = 'unit' AND a.unit_fid < b.unit_fid AND shared > 1
