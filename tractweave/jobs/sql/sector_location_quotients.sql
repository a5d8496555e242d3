SELECT *, n_businesses / sum(n_businesses) OVER (PARTITION BY cve_unidad_territorial) AS unit_share,
    unit_share * sum(n_businesses) OVER () / sum(n_businesses) OVER (PARTITION BY sector) AS location_quotient
FROM (
    SELECT cve_unidad_territorial, left(cve_scian, 2) AS sector, count(DISTINCT id_denue) AS n_businesses
    FROM current_businesses
    JOIN places_in_units USING (longitud, latitud)
    WHERE cve_scian IS NOT NULL
    GROUP BY ALL
)
