SELECT z.*
FROM prepare_zones z
JOIN geometry_validity ON layer_name = 'zone' AND fid = zone_fid
WHERE verdict = 'valid'
