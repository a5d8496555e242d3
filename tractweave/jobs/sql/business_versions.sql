WITH marked AS (
    SELECT *, (earlier, cve_scian, estrato_personal, cve_ageb) IS DISTINCT FROM
        lag((snapshot, cve_scian, estrato_personal, cve_ageb)) OVER (PARTITION BY id_denue ORDER BY snapshot) AS starts
    FROM dedupe_businesses
    JOIN listing_calendar USING (snapshot)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY id_denue ORDER BY snapshot) AS INT) AS version_no
    FROM marked
)
SELECT id_denue, version_no, min(snapshot) AS valid_from, last(later ORDER BY snapshot) AS valid_to,
    count(*) AS n_snapshots, cve_scian, estrato_personal, cve_ageb
FROM numbered
GROUP BY ALL
