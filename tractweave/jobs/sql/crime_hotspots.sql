WITH rates AS (
    SELECT zone_fid, tasa_delitos_km2, count(*) OVER () AS n, avg(tasa_delitos_km2) OVER () AS mean,
        stddev_pop(tasa_delitos_km2) OVER () AS spread
    FROM security_features
    SEMI JOIN valid_zones USING (zone_fid)
), sums AS (
    SELECT r.*, count(o.zone_fid) + 1 AS k, coalesce(sum(o.tasa_delitos_km2), 0) AS around
    FROM rates r
    LEFT JOIN zone_adjacency a USING (zone_fid)
    LEFT JOIN rates o ON o.zone_fid = a.neighbour_fid
    GROUP BY ALL
)
SELECT zone_fid, tasa_delitos_km2, k - 1 AS n_neighbours,
    if(spread = 0 OR k = n, NULL, (tasa_delitos_km2 + around - k * mean) / (spread * sqrt(k * (n - k) / (n - 1)))) AS z_score,
    CASE WHEN z_score >= 1.96 THEN 'hot' WHEN z_score <= -1.96 THEN 'cold' ELSE 'none' END AS spot
FROM sums
