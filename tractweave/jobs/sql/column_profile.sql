WITH numbers AS (
    SELECT unnest(['area_m2', 'price', 'latitud', 'longitud']) AS column_name, unnest([area_m2, price, latitud, longitud]) AS raw
    FROM property_prices
), commonest AS (
    SELECT property_type, count(*) AS n FROM property_prices WHERE property_type IS NOT NULL
    GROUP BY ALL ORDER BY n DESC, property_type LIMIT 1
)
SELECT column_name, count(*) AS n_total, count(known) AS n_non_null, count(*) - count(known) AS n_null,
    count(DISTINCT known) AS n_distinct, avg(figure) AS mean_value, stddev_samp(figure) AS std_value, min(figure) AS min_value,
    quantile_cont(figure, 0.25) AS p25, quantile_cont(figure, 0.5) AS p50, quantile_cont(figure, 0.75) AS p75,
    max(figure) AS max_value
FROM (SELECT column_name, if(isnan(raw), NULL, raw) AS known, if(isfinite(raw), raw, NULL) AS figure FROM numbers)
GROUP BY column_name
UNION ALL BY NAME
SELECT 'property_type' AS column_name, count(*) AS n_total, count(property_type) AS n_non_null,
    count(*) - count(property_type) AS n_null, count(DISTINCT property_type) AS n_distinct,
    (SELECT property_type FROM commonest) AS top_value, (SELECT n FROM commonest) AS top_count
FROM property_prices
