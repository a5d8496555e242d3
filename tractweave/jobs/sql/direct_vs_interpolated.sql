WITH inside AS (
    SELECT DISTINCT longitud, latitud, cve_unidad_territorial
    FROM places_in_units
    JOIN geometry_validity ON layer_name = 'unit' AND fid = unit_fid AND verdict = 'valid'
), direct AS (
    SELECT cve_unidad_territorial, count(id_denue) AS businesses
    FROM latest_snapshot
    JOIN inside USING (longitud, latitud)
    GROUP BY ALL
)
SELECT cve_unidad_territorial, coalesce(any_value(businesses), 0) AS direct_count,
    max(num_negocios) FILTER (business_key = 'cve_ageb') AS by_short_code,
    max(num_negocios) FILTER (business_key = 'cvegeo') AS by_full_key,
    by_short_code / nullif(direct_count, 0) AS short_code_ratio, by_full_key / nullif(direct_count, 0) AS full_key_ratio
FROM pooled_unit_measures
LEFT JOIN direct USING (cve_unidad_territorial)
GROUP BY cve_unidad_territorial
