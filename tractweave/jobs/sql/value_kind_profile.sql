SELECT table_name, column_name,
    CASE WHEN raw IS NULL THEN 'null'
         WHEN regexp_full_match(raw, ' *[+-]?\d+ *') THEN 'integer'
         WHEN regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN 'decimal'
         ELSE 'text' END AS value_kind,
    count(*) AS n_values
FROM (
    SELECT 'census_blocks' AS table_name, unnest(['pobtot', 'graproes', 'vivtot', 'vph_inter']) AS column_name,
        unnest([pobtot, graproes, vivtot, vph_inter]) AS raw
    FROM census_blocks
    UNION ALL
    SELECT 'business_records', unnest(['latitud', 'longitud', 'cve_ageb', 'personal_ocupado_estrato']),
        unnest([latitud, longitud, cve_ageb, personal_ocupado_estrato])
    FROM business_records
)
GROUP BY ALL
