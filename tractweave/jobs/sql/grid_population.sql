-- Measures each zone against the western and eastern side of every cell in its bounds.
WITH grid_columns AS (
    SELECT *, unnest(range(floor(min_x / 500)::BIGINT, floor(max_x / 500)::BIGINT + 1)) AS cell_x FROM valid_zones
), cells AS (
    SELECT *, unnest(range(floor(min_y / 500)::BIGINT, floor(max_y / 500)::BIGINT + 1)) AS cell_y FROM grid_columns
), gaps AS (
    SELECT zone_fid, cvegeo, ageb_area_total, cell_x, cell_y, side * (1 - 2 * wall) AS side,
        greatest(south, 500 * cell_y) AS low, least(north, 500 * cell_y + 500) AS high,
        south_x - 500 * (cell_x + wall) + slope * (low - south) AS gap0,
        south_x - 500 * (cell_x + wall) + slope * (high - south) AS gap1
    FROM cells
    JOIN valid_edges ON layer_name = 'zone' AND fid = zone_fid, (VALUES (0), (1)) walls (wall)
    WHERE low < high
), pieces AS (
    SELECT zone_fid, cvegeo, ageb_area_total, cell_x, cell_y, sum(-side * (high - low) / 4 * if(
        gap0 * gap1 >= 0, abs(gap0) + abs(gap1), (gap0 * gap0 + gap1 * gap1) / (abs(gap0) + abs(gap1)))) AS shared
    FROM gaps
    GROUP BY ALL
)
SELECT cell_x, cell_y, sum(shared) AS covered_m2, sum(pob_total * shared / ageb_area_total) AS pob_total,
    sum(viviendas_totales * shared / ageb_area_total) AS viviendas_totales
FROM pieces
JOIN census_by_zone USING (cvegeo)
WHERE shared > 0.001
GROUP BY ALL
