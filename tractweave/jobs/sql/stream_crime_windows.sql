SELECT window_start, categoria_delito, window_start + INTERVAL 28 DAY AS window_end, count(*) AS n_reports,
    count(*) FILTER (received_at >= window_start + INTERVAL 28 DAY) AS n_late
FROM (
    SELECT DISTINCT report_id, received_at, fecha_hecho, categoria_delito,
        date_trunc('week', fecha_hecho) - to_days(unnest([0, 7, 14, 21])) AS window_start
    FROM crime_reports
    WHERE fecha_hecho IS NOT NULL AND categoria_delito IS NOT NULL
)
GROUP BY window_start, categoria_delito
