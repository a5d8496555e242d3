SELECT r.*, snapshot,
    try_cast(regexp_extract(latitud, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf) *$', 1) AS DOUBLE) AS lat,
    try_cast(regexp_extract(longitud, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf) *$', 1) AS DOUBLE) AS lon,
    CASE WHEN snapshot IS NULL THEN 'undated'
         WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinates'
         WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range'
         WHEN lat = 0 AND lon = 0 THEN 'zero_coordinates'
         WHEN cve_ageb IS NULL THEN 'no_zone_code'
         ELSE 'kept' END AS outcome
FROM business_records r
JOIN dated_files ON path = source_file
