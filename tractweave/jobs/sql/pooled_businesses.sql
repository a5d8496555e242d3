-- Each zone's business figures under either `business_key`.
WITH pools AS (
    SELECT zone_fid, ageb_area_total, unnest(['cve_ageb', 'cvegeo']) AS business_key, unnest([cve_ageb, cvegeo]) AS pool
    FROM prepare_zones
), counts AS (
    SELECT business_key, pool, count(id_denue) AS businesses, count(DISTINCT cve_scian) AS activities
    FROM latest_snapshot
    JOIN places_in_zones USING (longitud, latitud)
    JOIN pools USING (zone_fid)
    GROUP BY ALL
)
SELECT business_key, zone_fid, coalesce(ageb_area_total, 0) / 1e6 AS ageb_area_km2,
    coalesce(businesses, 0) AS num_negocios, coalesce(activities, 0) AS indice_diversidad,
    num_negocios / (ageb_area_km2 + 1e-9) AS densidad_negocios,
    indice_diversidad / (ageb_area_km2 + 1e-9) AS densidad_diversidad
FROM pools
LEFT JOIN counts USING (business_key, pool)
