WITH counts AS (
    SELECT cvegeo, count(*) AS total, count(*) FILTER (received_at < '2024-12-01') AS early
    FROM received_incidents
    JOIN places_in_zones USING (longitud, latitud)
    GROUP BY cvegeo
)
SELECT cve_unidad_territorial,
    sum(fragmento_area * coalesce(early, 0) / (ageb_area_total / 1e6 + 1e-6)) / sum(fragmento_area) AS rate_before,
    sum(fragmento_area * tasa_delitos_km2) / sum(fragmento_area) AS rate_after,
    coalesce(bool_or(total > early), false) AS was_updated
FROM pooled_fragments
LEFT JOIN counts USING (cvegeo)
WHERE business_key = 'cvegeo' AND cve_unidad_territorial IS NOT NULL
GROUP BY cve_unidad_territorial
