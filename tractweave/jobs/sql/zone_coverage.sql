SELECT zone_fid, cvegeo, pob_total, count(cveut) AS n_units,
    coalesce(sum(fragmento_area / (zone_area + 1e-9)) FILTER (cveut IS NOT NULL), 0) AS weight_sum,
    pob_total * weight_sum AS apportioned_population,
    CASE WHEN n_units = 0 THEN 'none' WHEN weight_sum < 0.999 THEN 'partial'
         WHEN weight_sum > 1.001 THEN 'excess' ELSE 'full' END AS coverage
FROM attach_census
LEFT JOIN overlay_intersection USING (zone_fid)
LEFT JOIN unit_polygons USING (unit_fid)
GROUP BY zone_fid, cvegeo, pob_total
