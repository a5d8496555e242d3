SELECT 1 AS stage_no, 'prepare_zones' AS stage_name, 1 AS written_in_run, count(*) AS n_rows FROM prepare_zones
UNION ALL SELECT 2, 'census_by_zone', 1, count(*) FROM census_by_zone
UNION ALL SELECT 3, 'prepare_units', 1, count(*) FROM prepare_units
UNION ALL SELECT 4, 'clean_businesses', 1, count(*) FROM clean_businesses
UNION ALL SELECT 5, 'prepare_incidents', 1, count(*) FROM prepare_incidents
UNION ALL SELECT 6, 'zone_features', 2, count(*) FROM zone_features
UNION ALL SELECT 7, 'weighted_fragments', 2, count(*) FROM weighted_fragments
UNION ALL SELECT 8, 'build_unit_features', 2, count(*) FROM build_unit_features
