SELECT report_id, latitud, longitud, x AS easting, y AS northing
FROM crime_reports
JOIN projected_places USING (longitud, latitud)
WHERE placed
