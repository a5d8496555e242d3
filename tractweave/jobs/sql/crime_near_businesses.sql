WITH pairs AS (
    SELECT id_denue, report_id, sqrt(pow(b.x - i.x, 2) + pow(b.y - i.y, 2)) AS distance
    FROM current_businesses b
    JOIN (SELECT * FROM received_incidents JOIN projected_places USING (longitud, latitud) WHERE placed) i
        ON i.x BETWEEN b.x - 251 AND b.x + 251
    WHERE distance <= 250
)
SELECT id_denue, count(DISTINCT report_id) FILTER (distance <= 100) AS n_within_100m,
    count(DISTINCT report_id) AS n_within_250m, min(distance) AS nearest_m
FROM current_businesses
LEFT JOIN pairs USING (id_denue)
GROUP BY id_denue
