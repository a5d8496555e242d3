WITH used AS (
    SELECT DISTINCT id_denue, nombre_establecimiento, cve_scian, b.latitud, b.longitud, x, y,
        trim(regexp_replace(upper(strip_accents(nombre_establecimiento)), '[\s\pZ]+', ' ', 'g')) AS name
    FROM parsed_businesses b
    JOIN projected_places p ON p.longitud = lon AND p.latitud = lat
    WHERE placed AND nombre_establecimiento IS NOT NULL AND cve_scian IS NOT NULL
), candidates AS (
    SELECT a.nombre_establecimiento, a.cve_scian, a.latitud, a.longitud, b.id_denue AS candidate,
        if(abs(length(a.name) - length(b.name)) <= 2, levenshtein(a.name, b.name), NULL) AS edits
    FROM used a
    JOIN used b ON a.cve_scian = b.cve_scian AND pow(a.x - b.x, 2) + pow(a.y - b.y, 2) <= 2500
    WHERE a.id_denue IS NULL AND b.id_denue IS NOT NULL AND edits <= 2
)
SELECT nombre_establecimiento, cve_scian, latitud, longitud, count(DISTINCT candidate) AS n_candidates,
    first(candidate ORDER BY edits, candidate) AS matched_id, CAST(min(edits) AS INT) AS name_distance
FROM used
LEFT JOIN candidates USING (nombre_establecimiento, cve_scian, latitud, longitud)
WHERE id_denue IS NULL
GROUP BY ALL
