SELECT snapshot, count(*) AS n_records,
    count(*) FILTER (list_contains(codes, cve_ageb)) AS n_agree,
    count(codes) - n_agree AS n_disagree,
    count(*) - count(codes) AS n_outside
FROM clean_businesses
LEFT JOIN (SELECT longitud, latitud, list(cve_ageb) AS codes FROM places_in_zones GROUP BY ALL) USING (longitud, latitud)
GROUP BY snapshot
