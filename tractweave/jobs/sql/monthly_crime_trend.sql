WITH months AS (
    SELECT cve_unidad_territorial, CAST(date_trunc('month', fecha_hecho) AS DATE) AS month_start,
        count(DISTINCT report_id) AS n_incidents
    FROM received_incidents
    JOIN places_in_units USING (longitud, latitud)
    WHERE fecha_hecho IS NOT NULL
    GROUP BY ALL
)
SELECT a.*, CAST(sum(b.n_incidents) FILTER (b.month_start > a.month_start - INTERVAL 1 YEAR) AS BIGINT) AS trailing_12_months,
    coalesce(max(b.n_incidents) FILTER (b.month_start = a.month_start - INTERVAL 1 YEAR), 0) AS year_before
FROM months a
JOIN months b ON a.cve_unidad_territorial = b.cve_unidad_territorial AND b.month_start <= a.month_start
GROUP BY ALL
