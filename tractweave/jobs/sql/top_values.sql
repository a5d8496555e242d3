SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, top_value) AS INT) AS rank_no,
    top_value, count(*) AS n_rows
FROM (
    UNPIVOT business_records
    ON nombre_establecimiento, cve_scian, personal_ocupado_estrato, codigo_postal, cve_ageb
    INTO NAME column_name VALUE top_value
)
GROUP BY column_name, top_value
QUALIFY rank_no <= 10
