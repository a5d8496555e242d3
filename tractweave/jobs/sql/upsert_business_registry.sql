SELECT id_denue, min(snapshot) OVER business AS first_snapshot, snapshot AS last_snapshot,
    count(*) OVER business AS n_snapshots, latitud, longitud, cve_scian, estrato_personal, cve_ageb,
    snapshot = max(snapshot) OVER () AS is_active
FROM dedupe_businesses
WINDOW business AS (PARTITION BY id_denue)
QUALIFY snapshot = max(snapshot) OVER business
