WITH readings AS (
    SELECT zone_fid, unnest(['pob_total', 'escolaridad_promedio', 'tasa_delitos_km2']) AS measure_name,
        unnest([pob_total, escolaridad_promedio, tasa_delitos_km2]) AS figure
    FROM security_features
    SEMI JOIN valid_zones USING (zone_fid)
    LEFT JOIN census_by_zone USING (cvegeo)
), centred AS (
    SELECT *, figure - avg(figure) OVER (PARTITION BY measure_name) AS d FROM readings
), linked AS (
    SELECT a.measure_name, count(a.d * b.d) AS links, sum(a.d * b.d) AS products
    FROM zone_adjacency l
    JOIN centred a USING (zone_fid)
    JOIN centred b ON b.zone_fid = l.neighbour_fid AND b.measure_name = a.measure_name
    GROUP BY ALL
)
SELECT measure_name, count(d) AS n_zones, coalesce(any_value(links), 0) AS n_links,
    if(min(d) < max(d), n_zones / n_links * any_value(products) / sum(d * d), NULL) AS morans_i
FROM (SELECT unnest(['pob_total', 'escolaridad_promedio', 'tasa_delitos_km2']) AS measure_name)
LEFT JOIN centred USING (measure_name)
LEFT JOIN linked USING (measure_name)
GROUP BY measure_name
