SELECT * EXCLUDE (business_key) FROM pooled_zone_features WHERE business_key = 'cve_ageb'
