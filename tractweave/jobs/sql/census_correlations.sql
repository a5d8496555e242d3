SELECT a.measure_name AS col_a, b.measure_name AS col_b, count(a.figure + b.figure) AS n_pairs,
    nullif(corr(a.figure, b.figure), 'NaN') AS r
FROM census_values a
JOIN census_values b USING (block_no)
GROUP BY ALL
