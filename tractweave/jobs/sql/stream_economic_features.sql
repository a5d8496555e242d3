SELECT zone_fid, snapshot, count(id_denue) AS num_negocios, count(DISTINCT cve_scian) AS indice_diversidad
FROM latest_snapshot
JOIN places_in_zones USING (longitud, latitud)
GROUP BY ALL
