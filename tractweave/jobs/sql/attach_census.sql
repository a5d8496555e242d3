SELECT cvegeo, zone_fid, c.* EXCLUDE (cvegeo)
FROM prepare_zones
JOIN census_by_zone c USING (cvegeo)
