WITH located AS (
    SELECT price_id, observed_on, min(zone_fid) AS zone_fid
    FROM property_prices
    JOIN places_in_zones USING (longitud, latitud)
    WHERE observed_on IS NOT NULL
    GROUP BY ALL
), dated AS (
    SELECT * FROM located ASOF LEFT JOIN (SELECT DISTINCT snapshot FROM clean_businesses) ON observed_on >= snapshot
)
SELECT price_id, zone_fid, snapshot,
    if(snapshot IS NULL, NULL, (
        SELECT count(DISTINCT id_denue)
        FROM clean_businesses b JOIN places_in_zones z USING (longitud, latitud)
        WHERE z.zone_fid = p.zone_fid AND b.snapshot = p.snapshot
    )) AS num_negocios,
    (
        SELECT count(DISTINCT report_id)
        FROM received_incidents JOIN places_in_zones z USING (longitud, latitud)
        WHERE z.zone_fid = p.zone_fid AND received_at >= observed_on - 365 AND received_at < observed_on
    ) AS recent_incidents
FROM dated p
