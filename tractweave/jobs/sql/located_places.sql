-- Each place with each polygon that holds it, by a ray towards the east.
WITH candidates AS MATERIALIZED (
    SELECT p.*, layer_name, fid
    FROM projected_places p
    JOIN polygon_measures ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y
    WHERE placed
), sides AS (
    SELECT *, (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0) AS turn
    FROM candidates
    JOIN projected_edges USING (layer_name, fid)
    WHERE y BETWEEN least(y0, y1) AND greatest(y0, y1)
)
SELECT longitud, latitud, layer_name, fid
FROM sides
GROUP BY ALL
HAVING bool_or(turn = 0 AND x BETWEEN least(x0, x1) AND greatest(x0, x1))
    OR count(*) FILTER ((y0 > y) != (y1 > y) AND (turn > 0) = (y1 > y0)) % 2 = 1
