WITH ranges AS (
    SELECT *, CAST(figure * 100 AS BIGINT) AS cents, min(cents) OVER layer AS low, max(cents) OVER layer - low AS span
    FROM unit_values
    WHERE measure_name IN ('escolaridad_promedio', 'porc_viv_con_internet', 'pob_total')
    WINDOW layer AS (PARTITION BY measure_name)
)
SELECT unit_fid, measure_name AS layer_name, cve_unidad_territorial, figure AS layer_value,
    CAST(least(6 * (cents - low) // greatest(span, 1), 5) AS INT) AS class_no,
    (low + class_no * span / 6) / 100 AS lower_edge, (low + (class_no + 1) * span / 6) / 100 AS upper_edge
FROM ranges
