-- The listings of the newest snapshot that can be projected, with their position in metres.
SELECT *
FROM (SELECT * FROM dedupe_businesses QUALIFY snapshot = max(snapshot) OVER ())
JOIN projected_places USING (longitud, latitud)
WHERE placed
