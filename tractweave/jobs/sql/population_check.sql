SELECT CAST(coalesce(sum(pob_total), 0) AS BIGINT) AS population, CAST(9209944 AS BIGINT) AS control_total,
    population - control_total AS gap, 100 * gap / control_total AS gap_percent
FROM build_unit_features
