-- Of the final table's columns, only the name can be null.
WITH counts AS (
    SELECT count(*) AS n_rows, count(*) - count(nombre_unidad_territorial) AS n_null FROM build_unit_features
)
SELECT 'structure' AS section_name, 'table' AS subject, 'rows' AS metric, CAST(n_rows AS DOUBLE) AS metric_value,
    NULL AS unit_name
FROM counts
UNION ALL SELECT 'integrity', 'table', 'nulls', n_null, NULL FROM counts
UNION ALL SELECT 'integrity', 'nombre_unidad_territorial', 'nulls', n_null, NULL FROM counts WHERE n_null > 0
UNION ALL SELECT 'integrity', 'table', 'infinities', count(*) FILTER (isinf(figure)), NULL FROM unit_values
UNION ALL
SELECT 'statistics', measure_name, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
    unnest([count(figure), avg(figure), stddev_samp(figure)] || quantile_cont(figure, [0, 0.25, 0.5, 0.75, 1])), NULL
FROM unit_values
GROUP BY measure_name
UNION ALL
SELECT 'correlation', a.measure_name, b.measure_name, nullif(corr(a.figure, b.figure), 'NaN'), NULL
FROM unit_values a
JOIN unit_values b USING (unit_fid)
GROUP BY a.measure_name, b.measure_name
UNION ALL
SELECT 'ranking', ranked_by, CAST(rank_no AS TEXT), figure, nombre_unidad_territorial
FROM unit_rankings r
JOIN unit_values v ON v.unit_fid = r.unit_fid AND measure_name = ranked_by
