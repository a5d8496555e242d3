-- Pairs of a unit's edge and another polygon's, with the gap between them over their common northings.
WITH candidates AS MATERIALIZED (
    SELECT a.fid AS unit_fid, b.layer_name, b.fid
    FROM polygon_measures a
    JOIN polygon_measures b ON a.min_x < b.max_x AND b.min_x < a.max_x AND a.min_y < b.max_y AND b.min_y < a.max_y
    WHERE a.layer_name = 'unit'
), own_edges AS MATERIALIZED (
    SELECT c.*, e.* EXCLUDE (layer_name, fid)
    FROM candidates c
    JOIN valid_edges e ON e.layer_name = 'unit' AND e.fid = unit_fid
)
SELECT unit_fid, layer_name, fid, e.side * f.side AS side,
    greatest(e.south, f.south) AS low, least(e.north, f.north) AS high,
    e.south_x - f.south_x + e.slope * (low - e.south) - f.slope * (low - f.south) AS gap0,
    e.south_x - f.south_x + e.slope * (high - e.south) - f.slope * (high - f.south) AS gap1
FROM own_edges e
JOIN valid_edges f USING (layer_name, fid)
WHERE low < high
