WITH moments AS (
    SELECT zone_fid, fecha_hecho, count(DISTINCT report_id) AS n_events,
        fecha_hecho > lag(fecha_hecho) OVER (PARTITION BY zone_fid ORDER BY fecha_hecho) + INTERVAL 72 HOUR AS starts
    FROM received_incidents
    JOIN places_in_zones USING (longitud, latitud)
    WHERE fecha_hecho IS NOT NULL
    GROUP BY zone_fid, fecha_hecho
)
SELECT zone_fid, min(fecha_hecho) AS first_at, max(fecha_hecho) AS last_at, CAST(sum(n_events) AS BIGINT) AS n_events
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY zone_fid ORDER BY fecha_hecho) AS run FROM moments)
GROUP BY zone_fid, run
HAVING sum(n_events) >= 3
