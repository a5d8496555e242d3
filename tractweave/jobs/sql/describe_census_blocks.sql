SELECT left(cvegeo, 5) AS municipality, measure_name, count(figure) AS n_values, count(*) - count(figure) AS n_missing,
    avg(figure) AS mean_value, stddev_samp(figure) AS std_value, min(figure) AS min_value,
    quantile_cont(figure, 0.25) AS p25, quantile_cont(figure, 0.5) AS p50, quantile_cont(figure, 0.75) AS p75,
    max(figure) AS max_value
FROM census_values
GROUP BY ALL
