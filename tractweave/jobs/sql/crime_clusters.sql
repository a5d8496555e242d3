WITH RECURSIVE pairs AS (
    SELECT a.report_id, b.report_id AS other
    FROM current_incidents a
    JOIN current_incidents b ON b.x BETWEEN a.x - 51 AND a.x + 51
    WHERE sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 50
), cores AS (
    SELECT report_id FROM pairs GROUP BY report_id HAVING count(*) >= 5
), from_cores AS (
    SELECT * FROM pairs SEMI JOIN cores USING (report_id)
), reachable AS (
    SELECT report_id, report_id AS origin FROM cores WHERE report_id NOT IN (SELECT other FROM from_cores WHERE report_id < other)
    UNION
    SELECT other, origin FROM reachable JOIN from_cores USING (report_id)
)
SELECT report_id,
    CASE WHEN report_id IN (SELECT * FROM cores) THEN 'core' WHEN min(origin) IS NULL THEN 'noise' ELSE 'border' END AS point_role,
    min(origin) AS cluster_id
FROM current_incidents
LEFT JOIN reachable USING (report_id)
GROUP BY report_id
