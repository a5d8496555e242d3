-- Fragments with their weight and their zone's features, under either `business_key`.
SELECT z.*, unit_fid, cveut AS cve_unidad_territorial, fragmento_area, fragmento_area / (ageb_area_total + 1e-9) AS w
FROM overlay_intersection
JOIN pooled_zone_features z USING (zone_fid)
JOIN unit_polygons USING (unit_fid)
