-- The zone features under either `business_key`.
SELECT business_key, zone_fid, z.cvegeo, coalesce(ageb_area_total, 0) AS ageb_area_total, pob_total, viviendas_totales,
    viv_con_internet, coalesce(escolaridad_promedio, 0) AS escolaridad_promedio, num_negocios, indice_diversidad,
    densidad_negocios, densidad_diversidad, tasa_delitos_km2
FROM prepare_zones z
JOIN census_by_zone c ON c.cvegeo = z.cvegeo
JOIN pooled_businesses USING (zone_fid)
JOIN security_features USING (zone_fid)
