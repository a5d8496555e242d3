-- Every lon/lat pair in any table, in UTM zone 14N by the sixth-order Krüger series.
WITH places AS (
    SELECT x AS longitud, y AS latitud FROM stored_vertices WHERE crs = 'EPSG:4326'
    UNION
    SELECT * FROM (
        SELECT longitud, latitud FROM crime_reports
        UNION SELECT longitud, latitud FROM property_prices
        UNION SELECT lon, lat FROM parsed_businesses
    )
    WHERE longitud BETWEEN -102 AND -96 AND latitud BETWEEN 0 AND 84
), conformal AS (
    SELECT *,
        radians(longitud + 99) AS turn,
        sinh(asinh(tan(radians(latitud))) - 8.181919084262149e-2 * atanh(8.181919084262149e-2 * sin(radians(latitud)))) AS t,
        atan2(t, cos(turn)) AS xi,
        asinh(sin(turn) / sqrt(t * t + cos(turn) * cos(turn))) AS eta,
        [8.377318206244698e-4, 7.608527773572307e-7, 1.1976455033294527e-9,
         2.4291706072013587e-12, 5.711757677865804e-15, 1.4911177312583895e-17] AS alpha
    FROM places
)
SELECT longitud, latitud,
    longitud BETWEEN -102 AND -96 AND latitud BETWEEN 0 AND 84 AS placed,
    5e5 + 0.9996e0 * 6367449.145823415e0
        * (eta + list_sum([alpha[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 7)])) AS x,
    0.9996e0 * 6367449.145823415e0
        * (xi + list_sum([alpha[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 7)])) AS y
FROM conformal
