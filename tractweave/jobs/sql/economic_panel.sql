WITH matches AS (
    SELECT zone_fid, snapshot, id_denue, cve_scian, true AS matched
    FROM clean_businesses
    JOIN places_in_zones USING (longitud, latitud)
)
SELECT zone_fid, snapshot, count(matched) AS n_records, count(id_denue) AS num_negocios,
    count(DISTINCT cve_scian) AS indice_diversidad,
    num_negocios / (ageb_area_total / 1e6 + 1e-9) AS densidad_negocios,
    n_records - lag(n_records) OVER (PARTITION BY zone_fid ORDER BY snapshot) AS record_change
FROM prepare_zones
JOIN (SELECT DISTINCT snapshot FROM clean_businesses) ON ageb_area_total IS NOT NULL
LEFT JOIN matches USING (zone_fid, snapshot)
GROUP BY zone_fid, snapshot, ageb_area_total
