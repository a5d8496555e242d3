-- The reports whose current version is high-impact and can be projected.
SELECT *
FROM upsert_crime_reports
JOIN high_impact_categories USING (categoria_delito)
JOIN projected_places USING (longitud, latitud)
WHERE placed
