-- Both polygon layers in one table, with whether each polygon is usable.
SELECT *, coalesce(
    crs IN ('EPSG:4326', 'EPSG:32614')
    AND len(geom) > 0
    AND len([1 FOR piece IN geom IF len(piece) > 0]) = len(geom)
    AND len([1 FOR ring IN flatten(geom) IF len(ring) >= 4 AND ring[1] = ring[-1]]) = len(flatten(geom))
    AND len([1 FOR p IN flatten(flatten(geom)) IF isfinite(p.x) AND isfinite(p.y)]) = len(flatten(flatten(geom))),
    false) AS usable
FROM (
    SELECT 'zone' AS layer_name, zone_fid AS fid, crs, geom FROM zone_polygons
    UNION ALL
    SELECT 'unit', unit_fid, crs, geom FROM unit_polygons
)
