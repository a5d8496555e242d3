-- The edges of valid polygons from south to north; `side` is 1 if the polygon lies to the east.
SELECT layer_name, fid, least(y0, y1) AS south, greatest(y0, y1) AS north, if(y0 < y1, x0, x1) AS south_x,
    (x1 - x0) / (y1 - y0) AS slope, sign(y0 - y1) * sign(ring_area) * if(ring_no = 1, 1, -1) AS side
FROM projected_edges
JOIN geometry_validity USING (layer_name, fid)
WHERE verdict = 'valid' AND y0 != y1
