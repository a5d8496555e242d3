WITH RECURSIVE commercial AS (
    SELECT zone_fid, count(DISTINCT id_denue) AS n_businesses
    FROM latest_snapshot
    JOIN places_in_zones USING (longitud, latitud)
    SEMI JOIN valid_zones USING (zone_fid)
    GROUP BY zone_fid, ageb_area_total
    HAVING n_businesses / (ageb_area_total / 1e6) >= 75
), reachable AS (
    SELECT zone_fid, zone_fid AS reached FROM commercial
    UNION
    SELECT r.zone_fid, c.zone_fid
    FROM reachable r
    JOIN zone_adjacency a ON a.zone_fid = r.reached
    JOIN commercial c ON c.zone_fid = a.neighbour_fid
)
SELECT *, count(*) OVER district AS district_zones, CAST(sum(n_businesses) OVER district AS BIGINT) AS district_businesses
FROM commercial
JOIN (SELECT zone_fid, min(reached) AS district_id FROM reachable GROUP BY ALL) USING (zone_fid)
WINDOW district AS (PARTITION BY district_id)
