SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS earlier, lead(snapshot) OVER (ORDER BY snapshot) AS later
FROM (SELECT DISTINCT snapshot FROM dedupe_businesses)
