SELECT longitud, latitud, z.*
FROM located_places
JOIN prepare_zones z ON zone_fid = fid
WHERE layer_name = 'zone'
