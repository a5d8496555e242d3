SELECT left(cvegeo, 5) AS municipality, CAST(year(fecha_hecho) AS INT) AS year_no, categoria_delito,
    count(DISTINCT report_id) AS n_incidents, coalesce(any_value(people), 0) AS population,
    1e5 * n_incidents / nullif(population, 0) AS rate_per_100k
FROM current_incidents
JOIN places_in_zones USING (longitud, latitud)
LEFT JOIN (SELECT left(cvegeo, 5) AS code, sum(pob_total) AS people FROM census_by_zone GROUP BY ALL) ON code = left(cvegeo, 5)
WHERE cvegeo IS NOT NULL AND fecha_hecho IS NOT NULL
GROUP BY municipality, year_no, categoria_delito
