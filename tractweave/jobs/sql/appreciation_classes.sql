WITH trends AS (
    SELECT cve_unidad_territorial, count(*) AS n_prices,
        exp(regr_slope(ln(price / area_m2), (observed_on - DATE '2020-01-01') / 365.25)) - 1 AS appreciation
    FROM property_prices
    JOIN (SELECT DISTINCT longitud, latitud, cve_unidad_territorial FROM places_in_units) USING (longitud, latitud)
    WHERE observed_on IS NOT NULL AND isfinite(price) AND price > 0 AND isfinite(area_m2) AND area_m2 > 0
    GROUP BY cve_unidad_territorial
    HAVING count(*) >= 5 AND count(DISTINCT observed_on) >= 2
)
SELECT *,
    ['Bajo', 'Medio', 'Alto'][3 * (rank() OVER (ORDER BY round(appreciation, 9)) - 1) // count(*) OVER () + 1] AS appreciation_class
FROM trends
