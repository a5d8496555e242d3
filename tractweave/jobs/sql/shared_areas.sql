-- The area that each unit shares with each other polygon.
SELECT unit_fid, s.layer_name, s.fid, u.area AS unit_area, o.area AS other_area,
    sum(-side * (high - low) / 4 * if(
        gap0 * gap1 >= 0, abs(gap0) + abs(gap1), (gap0 * gap0 + gap1 * gap1) / (abs(gap0) + abs(gap1)))) AS shared
FROM facing_edges s
JOIN polygon_measures u ON u.layer_name = 'unit' AND u.fid = s.unit_fid
JOIN polygon_measures o ON o.layer_name = s.layer_name AND o.fid = s.fid
GROUP BY ALL
