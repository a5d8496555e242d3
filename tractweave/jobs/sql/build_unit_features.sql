SELECT * EXCLUDE (business_key) FROM pooled_unit_features WHERE business_key = 'cve_ageb'
