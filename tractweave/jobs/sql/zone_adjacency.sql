WITH corners AS (
    SELECT DISTINCT zone_fid, crs, x, y FROM stored_vertices JOIN valid_zones ON layer_name = 'zone' AND fid = zone_fid
)
SELECT a.zone_fid, b.zone_fid AS neighbour_fid, count(*) AS shared_vertices
FROM corners a
JOIN corners b USING (crs, x, y)
WHERE a.zone_fid != b.zone_fid
GROUP BY ALL
