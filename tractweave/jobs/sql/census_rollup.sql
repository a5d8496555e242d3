SELECT geo_level, if(geo_level = 'total', 'all', left(cvegeo, width)) AS geo_key,
    count(*) AS n_blocks, count(DISTINCT cvegeo) AS n_zones,
    coalesce(sum(pobtot), 0) AS pob_total, coalesce(sum(vivtot), 0) AS viviendas_totales,
    coalesce(sum(vph_inter), 0) AS viv_con_internet,
    sum(graproes * pobtot) / nullif(sum(pobtot) FILTER (graproes IS NOT NULL), 0) AS escolaridad_ponderada,
    100 * viv_con_internet / (viviendas_totales + 1e-6) AS porc_viv_con_internet
FROM parsed_census, (VALUES ('locality', 9), ('municipality', 5), ('state', 2), ('total', 0)) levels (geo_level, width)
WHERE NOT is_subtotal
GROUP BY geo_level, geo_key
