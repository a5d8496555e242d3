WITH careers AS (
    SELECT id_denue, min(snapshot) AS cohort, max(snapshot) AS last_seen,
        coalesce(left(first(cve_scian ORDER BY snapshot), 2), 'unknown') AS sector
    FROM dedupe_businesses
    GROUP BY id_denue
)
SELECT cohort, sector, s.snapshot, count(*) AS cohort_size, count(d.id_denue) AS n_listed,
    count(*) FILTER (last_seen >= s.snapshot) AS n_surviving, n_surviving / cohort_size AS survival_rate
FROM careers c
JOIN listing_calendar s ON s.snapshot >= cohort
LEFT JOIN dedupe_businesses d ON d.id_denue = c.id_denue AND d.snapshot = s.snapshot
GROUP BY cohort, sector, s.snapshot
