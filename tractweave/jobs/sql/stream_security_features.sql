SELECT zone_fid, count(*) AS conteo_delitos_alto_impacto, count(*) / (ageb_area_total / 1e6 + 1e-6) AS tasa_delitos_km2
FROM current_incidents
JOIN places_in_zones USING (longitud, latitud)
GROUP BY zone_fid, ageb_area_total
