-- Every point of the usable polygons, as stored.
WITH pieces AS (
    SELECT layer_name, fid, crs, generate_subscripts(geom, 1) AS piece_no, unnest(geom) AS piece
    FROM polygon_records
    WHERE usable
), rings AS (
    SELECT * EXCLUDE (piece), generate_subscripts(piece, 1) AS ring_no, unnest(piece) AS ring FROM pieces
), points AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) AS point_no, unnest(ring) AS p FROM rings
)
SELECT * EXCLUDE (p), p.x AS x, p.y AS y FROM points
