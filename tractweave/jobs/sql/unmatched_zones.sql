SELECT count(zone_fid) AS n_zones,
    count(zone_fid) FILTER (c.cvegeo IS NOT NULL) AS n_matched,
    count(zone_fid) FILTER (c.cvegeo IS NULL) AS n_unmatched,
    count(*) FILTER (zone_fid IS NULL) AS n_census_only,
    coalesce(sum(pob_total) FILTER (zone_fid IS NULL), 0) AS population_census_only
FROM prepare_zones z
FULL JOIN census_by_zone c ON z.cvegeo = c.cvegeo
