WITH listed AS (
    SELECT * FROM dedupe_businesses JOIN listing_calendar USING (snapshot)
), located AS (
    SELECT id_denue, zone_fid, snapshot, earlier, later FROM listed JOIN places_in_zones USING (longitud, latitud)
), compared AS (
    SELECT *
    FROM (SELECT id_denue, zone_fid, later AS snapshot, true AS was_in FROM located WHERE later IS NOT NULL)
    FULL JOIN (SELECT id_denue, zone_fid, snapshot, true AS is_in FROM located WHERE earlier IS NOT NULL)
        USING (id_denue, zone_fid, snapshot)
)
SELECT zone_fid, c.snapshot, count(was_in) AS n_before, count(is_in) AS n_after,
    count(*) FILTER (was_in IS NULL AND b.id_denue IS NULL) AS n_opened,
    count(*) FILTER (is_in IS NULL AND a.id_denue IS NULL) AS n_closed,
    count(b.id_denue) FILTER (was_in IS NULL) AS n_moved_in,
    count(a.id_denue) FILTER (is_in IS NULL) AS n_moved_out
FROM compared c
LEFT JOIN listed b ON b.id_denue = c.id_denue AND b.later = c.snapshot
LEFT JOIN listed a ON a.id_denue = c.id_denue AND a.snapshot = c.snapshot
GROUP BY ALL
