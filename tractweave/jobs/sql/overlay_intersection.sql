SELECT unit_fid, fid AS zone_fid, shared AS fragmento_area, unit_area, other_area AS zone_area
FROM shared_areas
WHERE layer_name = 'zone' AND shared > 1e-9 * least(unit_area, other_area)
