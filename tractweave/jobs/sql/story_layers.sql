WITH classes AS (
    SELECT layer_name, edge_no AS class_no, edge_value AS lower_edge,
        coalesce(lead(edge_value) OVER (PARTITION BY layer_name ORDER BY edge_no), edge_value) AS upper_edge
    FROM quantile_breaks
    QUALIFY class_no = 0 OR lower_edge < upper_edge
)
SELECT unit_fid, layer_name, cve_unidad_territorial, figure AS layer_value, class_no, lower_edge, upper_edge
FROM story_values
ASOF JOIN classes ON measure_name = layer_name AND compared >= lower_edge
