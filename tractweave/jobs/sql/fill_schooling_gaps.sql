WITH RECURSIVE filled (zone_fid, escolaridad_promedio, filled_in_round) USING KEY (zone_fid) AS (
    SELECT zone_fid, escolaridad_promedio, 0
    FROM valid_zones
    JOIN census_by_zone USING (cvegeo)
    WHERE escolaridad_promedio IS NOT NULL
    UNION ALL
    SELECT neighbour_fid, avg(escolaridad_promedio), max(filled_in_round) + 1
    FROM recurring.filled
    JOIN zone_adjacency USING (zone_fid)
    WHERE neighbour_fid NOT IN (SELECT zone_fid FROM recurring.filled)
    GROUP BY neighbour_fid
)
SELECT zone_fid, escolaridad_promedio, filled_in_round FROM valid_zones LEFT JOIN filled USING (zone_fid)
