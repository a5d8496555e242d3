-- One row per block and measure; values that are not finite are null.
SELECT block_no, cvegeo, measure_name, if(isfinite(figure), figure, NULL) AS figure
FROM (
    SELECT row_number() OVER () AS block_no, cvegeo,
        unnest(['pobtot', 'graproes', 'vivtot', 'vph_inter']) AS measure_name,
        unnest([pobtot, graproes, vivtot, vph_inter]) AS figure
    FROM parsed_census
    WHERE NOT is_subtotal
)
