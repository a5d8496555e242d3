-- Cuts the whole map into horizontal bands in which no edges cross.
WITH edges AS (
    SELECT * FROM valid_edges WHERE layer_name = 'unit'
), cuts AS (
    SELECT south AS low FROM edges
    UNION SELECT north FROM edges
    UNION SELECT low + (high - low) * gap0 / (gap0 - gap1) FROM facing_edges WHERE layer_name = 'unit' AND gap0 * gap1 < 0
), crossings AS (
    SELECT low, high, side, south_x - 5e5 + slope * (low - south) AS a, south_x - 5e5 + slope * (high - south) AS b
    FROM (SELECT low, lead(low) OVER (ORDER BY low) AS high FROM cuts)
    JOIN edges ON south <= low AND north >= high
), depths AS (
    SELECT *, sum(side) OVER (PARTITION BY low ORDER BY a + b ROWS UNBOUNDED PRECEDING) AS depth FROM crossings
), borders AS (
    SELECT *, ((depth - side > 0)::INT - (depth > 0)::INT) * (high - low) AS rise FROM depths
), centre AS (
    SELECT coalesce(fsum(rise * (a + b) / 2), 0) AS union_area_m2,
        5e5 + fsum(rise * (a * a + a * b + b * b) / 6) / union_area_m2 AS centre_x,
        fsum(rise * (low * (a + b) / 2 + (high - low) * (a + 2 * b) / 6)) / union_area_m2 AS centre_y
    FROM borders
), sphere AS (
    SELECT *,
        centre_y / (0.9996e0 * 6367449.145823415e0) AS u, (centre_x - 5e5) / (0.9996e0 * 6367449.145823415e0) AS v,
        [8.377321640579486e-4, 5.905870152220203e-8, 1.6734826652839968e-10, 2.1647980400627059e-13] AS beta,
        u - list_sum([beta[j] * sin(2 * j * u) * cosh(2 * j * v) FOR j IN range(1, 5)]) AS xi,
        v - list_sum([beta[j] * cos(2 * j * u) * sinh(2 * j * v) FOR j IN range(1, 5)]) AS eta,
        asin(sin(xi) / cosh(eta)) AS chi
    FROM centre
)
SELECT (SELECT count(DISTINCT fid) FROM edges) AS n_units, union_area_m2, centre_x, centre_y,
    degrees(chi + 3.356551485597e-3 * sin(2 * chi) + 6.571873263e-6 * sin(4 * chi)
        + 1.764672e-8 * sin(6 * chi) + 5.4e-11 * sin(8 * chi)) AS latitud,
    degrees(atan2(sinh(eta), cos(xi))) - 99 AS longitud
FROM sphere
