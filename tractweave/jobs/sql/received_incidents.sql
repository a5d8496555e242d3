-- Every received version of the high-impact reports that have coordinates.
SELECT *
FROM crime_reports
JOIN high_impact_categories USING (categoria_delito)
WHERE NOT isnan(latitud) AND NOT isnan(longitud)
