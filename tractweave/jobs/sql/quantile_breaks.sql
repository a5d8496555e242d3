WITH positions AS (
    SELECT measure_name, list(compared ORDER BY compared) AS sorted, unnest(range(11)) * (count(*) - 1) AS tenths
    FROM story_values
    GROUP BY measure_name
), edges AS (
    SELECT DISTINCT measure_name,
        sorted[tenths // 10 + 1] + tenths % 10 / 10 * (sorted[(tenths + 9) // 10 + 1] - sorted[tenths // 10 + 1]) AS edge_value
    FROM positions
)
SELECT measure_name AS layer_name,
    CAST(row_number() OVER (PARTITION BY measure_name ORDER BY edge_value) - 1 AS INT) AS edge_no, edge_value
FROM edges
