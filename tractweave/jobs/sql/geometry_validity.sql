-- Compares all edges of a polygon, and tests the middle of every stretch between touching points.
WITH RECURSIVE steps AS (
    SELECT layer_name || fid AS polygon, piece_no, ring_no, piece_no * 1000000 + ring_no AS ring,
        x AS x0, y AS y0, lead(x) OVER along AS x1, lead(y) OVER along AS y1, point_no
    FROM stored_vertices
    WINDOW along AS (PARTITION BY layer_name, fid, piece_no, ring_no ORDER BY point_no)
), edges AS (
    SELECT *, row_number() OVER (PARTITION BY polygon, ring ORDER BY point_no) AS edge_no,
        count(*) OVER (PARTITION BY polygon, ring) AS n_edges
    FROM steps
    WHERE x0 != x1 OR y0 != y1
), pairs AS (
    SELECT a.polygon, a.ring, a.edge_no, b.ring AS other, b.x0 AS x, b.y0 AS y, a.piece_no = b.piece_no AS same_piece,
        abs(a.edge_no - b.edge_no) IN (1, a.n_edges - 1) AS adjacent,
        sign((a.x1 - a.x0) * (b.y0 - a.y0) - (a.y1 - a.y0) * (b.x0 - a.x0)) AS s0,
        sign((a.x1 - a.x0) * (b.y1 - a.y0) - (a.y1 - a.y0) * (b.x1 - a.x0)) AS s1,
        sign((b.x1 - b.x0) * (a.y0 - b.y0) - (b.y1 - b.y0) * (a.x0 - b.x0)) AS t0,
        sign((b.x1 - b.x0) * (a.y1 - b.y0) - (b.y1 - b.y0) * (a.x1 - b.x0)) AS t1,
        least(greatest(a.x0, a.x1), greatest(b.x0, b.x1)) - greatest(least(a.x0, a.x1), least(b.x0, b.x1)) AS wide,
        least(greatest(a.y0, a.y1), greatest(b.y0, b.y1)) - greatest(least(a.y0, a.y1), least(b.y0, b.y1)) AS high,
        s0 = 0 AND s1 = 0 AND wide + high > 0 AS retraces,
        s0 = 0 AND (b.x0 - a.x0) * (b.x0 - a.x1) <= 0 AND (b.y0 - a.y0) * (b.y0 - a.y1) <= 0 AS starts_on
    FROM edges a
    JOIN edges b ON a.polygon = b.polygon AND (a.ring != b.ring OR a.edge_no != b.edge_no)
    WHERE wide >= 0 AND high >= 0 AND s0 * s1 <= 0 AND t0 * t1 <= 0
), cuts AS (
    SELECT polygon, ring, edge_no, x, y FROM pairs WHERE starts_on
    UNION SELECT polygon, ring, edge_no, x0, y0 FROM edges
    UNION SELECT polygon, ring, edge_no, x1, y1 FROM edges
), probes AS (
    SELECT polygon, ring, (x + lead(x) OVER along) / 2 AS x, (y + lead(y) OVER along) / 2 AS y
    FROM cuts
    WINDOW along AS (PARTITION BY polygon, ring, edge_no ORDER BY x, y)
), nesting AS (
    SELECT polygon, ring, other, bool_and(inside) AS wholly
    FROM (
        SELECT p.polygon, p.ring, e.ring AS other, x, y,
            count(*) FILTER ((y0 > y) != (y1 > y) AND x < x0 + (x1 - x0) * (y - y0) / (y1 - y0)) % 2 = 1 AS inside
        FROM probes p
        JOIN edges e ON e.polygon = p.polygon AND e.ring != p.ring
        WHERE x IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
    HAVING bool_or(inside)
), nested_in_pieces AS (
    SELECT polygon, ring, other // 1000000 AS piece_no,
        bool_or(other % 1000000 = 1) AND NOT bool_or(other % 1000000 > 1) AS in_its_ground
    FROM nesting
    GROUP BY ALL
), touches AS (
    SELECT DISTINCT polygon, unnest([ring, other]) AS ring, [ring // 1000000, x, y] AS spot
    FROM pairs
    WHERE starts_on AND same_piece AND ring != other
), reachable AS (
    SELECT DISTINCT polygon, ring, ring AS reached FROM touches
    UNION
    SELECT r.polygon, r.ring, b.ring
    FROM reachable r
    JOIN touches a ON a.polygon = r.polygon AND a.ring = r.reached
    JOIN touches b ON b.polygon = a.polygon AND b.spot = a.spot
), faults AS (
    SELECT polygon, 1 AS fault FROM steps GROUP BY polygon, ring HAVING count(DISTINCT [x0, y0]) < 3
    UNION ALL SELECT polygon, 2 FROM pairs WHERE ring = other AND (retraces OR NOT adjacent)
    UNION ALL SELECT polygon, 3 FROM pairs WHERE retraces OR (s0 * s1 < 0 AND t0 * t1 < 0)
    UNION ALL SELECT polygon, 3 FROM nesting WHERE NOT wholly
    UNION ALL SELECT polygon, 3 FROM nested_in_pieces WHERE in_its_ground AND piece_no != ring // 1000000
    UNION ALL
    SELECT polygon, 3
    FROM edges LEFT JOIN nested_in_pieces USING (polygon, ring, piece_no)
    WHERE ring_no > 1 AND in_its_ground IS NOT TRUE
    UNION ALL
    SELECT polygon, 3
    FROM touches JOIN (SELECT polygon, ring, min(reached) AS part FROM reachable GROUP BY ALL) USING (polygon, ring)
    GROUP BY polygon, part
    HAVING count(*) >= count(DISTINCT ring) + count(DISTINCT spot)
)
SELECT layer_name, fid, CASE
    WHEN coalesce(len(geom), 0) = 0 THEN 'empty'
    WHEN NOT usable THEN 'malformed'
    ELSE ['malformed', 'self_intersection', 'bad_topology', 'valid'][coalesce(fault, 4)]
END AS verdict
FROM polygon_records
LEFT JOIN (SELECT polygon, min(fault) AS fault FROM faults GROUP BY ALL) ON polygon = layer_name || fid
