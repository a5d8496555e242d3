WITH outside AS (
    SELECT DISTINCT * FROM reproject_reports ANTI JOIN places_in_zones USING (longitud, latitud)
), candidates AS MATERIALIZED (
    SELECT DISTINCT easting, northing, layer_name, fid
    FROM outside
    JOIN polygon_measures
        ON easting BETWEEN min_x - 1001 AND max_x + 1001 AND northing BETWEEN min_y - 1001 AND max_y + 1001
    WHERE layer_name = 'zone'
), feet AS (
    SELECT easting, northing, fid, x1 - x0 AS dx, y1 - y0 AS dy, easting - x0 AS px, northing - y0 AS py,
        if(dx = 0 AND dy = 0, 0, least(greatest((px * dx + py * dy) / (dx * dx + dy * dy), 0), 1)) AS t,
        sqrt(pow(px - t * dx, 2) + pow(py - t * dy, 2)) AS distance
    FROM candidates
    JOIN projected_edges USING (layer_name, fid)
), nearest AS (
    SELECT easting, northing, min(fid) AS zone_fid, min(distance) AS distance_m
    FROM (SELECT * FROM feet QUALIFY distance <= min(distance) OVER (PARTITION BY easting, northing) + 1e-6)
    GROUP BY ALL
    HAVING distance_m <= 1000
)
SELECT report_id, latitud, longitud, zone_fid, distance_m FROM outside LEFT JOIN nearest USING (easting, northing)
