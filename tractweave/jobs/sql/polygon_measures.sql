-- The area and bounds of each usable polygon.
SELECT layer_name, fid, sum(if(ring_no = 1, 1, -1) * abs(ring_area)) AS area,
    min(min_x) AS min_x, min(min_y) AS min_y, max(max_x) AS max_x, max(max_y) AS max_y
FROM (
    SELECT layer_name, fid, piece_no, ring_no, any_value(ring_area) AS ring_area,
        min(x0) AS min_x, min(y0) AS min_y, max(x0) AS max_x, max(y0) AS max_y
    FROM projected_edges
    GROUP BY ALL
)
GROUP BY ALL
