-- Every edge of the usable polygons in metres, with the signed area of its ring.
WITH vertices AS (
    SELECT v.* REPLACE (coalesce(p.x, v.x) AS x, coalesce(p.y, v.y) AS y)
    FROM stored_vertices v
    LEFT JOIN projected_places p ON v.crs = 'EPSG:4326' AND p.longitud = v.x AND p.latitud = v.y
), edges AS (
    SELECT layer_name, fid, piece_no, ring_no, x AS x0, y AS y0, lead(x) OVER ring AS x1, lead(y) OVER ring AS y1,
        first(x) OVER ring AS first_x
    FROM vertices
    WINDOW ring AS (PARTITION BY layer_name, fid, piece_no, ring_no ORDER BY point_no)
)
SELECT *,
    sum((x0 - first_x + (x1 - first_x)) * (y1 - y0) / 2) OVER (PARTITION BY layer_name, fid, piece_no, ring_no) AS ring_area
FROM edges
WHERE x1 IS NOT NULL
