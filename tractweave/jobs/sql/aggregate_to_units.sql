SELECT * EXCLUDE (business_key) FROM pooled_unit_measures WHERE business_key = 'cve_ageb'
