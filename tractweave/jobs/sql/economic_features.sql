SELECT zone_fid, cvegeo, cve_ageb, p.* EXCLUDE (business_key, zone_fid)
FROM prepare_zones
JOIN pooled_businesses p USING (zone_fid)
WHERE business_key = 'cve_ageb'
