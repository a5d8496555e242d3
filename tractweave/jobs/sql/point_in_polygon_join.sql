SELECT report_id, latitud, longitud, zone_fid
FROM crime_reports
JOIN places_in_zones USING (longitud, latitud)
