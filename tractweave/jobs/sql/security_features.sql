SELECT zone_fid, cvegeo, coalesce(ageb_area_total, 0) / 1e6 AS ageb_area_km2,
    coalesce(matches, 0) AS conteo_delitos_alto_impacto,
    conteo_delitos_alto_impacto / (ageb_area_km2 + 1e-6) AS tasa_delitos_km2
FROM prepare_zones
LEFT JOIN (
    SELECT cvegeo, count(*) AS matches FROM received_incidents JOIN places_in_zones USING (longitud, latitud) GROUP BY ALL
) USING (cvegeo)
