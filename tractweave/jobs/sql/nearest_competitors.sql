WITH pairs AS (
    SELECT a.id_denue, b.id_denue AS competitor_id, sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS distance_m
    FROM current_businesses a
    JOIN current_businesses b ON a.cve_scian = b.cve_scian AND a.id_denue != b.id_denue
)
SELECT id_denue,
    CAST(row_number() OVER (PARTITION BY id_denue ORDER BY round(distance_m, 3), competitor_id) AS INT) AS rank_no,
    competitor_id, distance_m
FROM pairs
QUALIFY rank_no <= 3
