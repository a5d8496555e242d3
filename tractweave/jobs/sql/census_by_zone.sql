SELECT cvegeo, coalesce(sum(pobtot), 0) AS pob_total, coalesce(sum(vivtot), 0) AS viviendas_totales,
    coalesce(sum(vph_inter), 0) AS viv_con_internet, avg(graproes) AS escolaridad_promedio
FROM parsed_census
WHERE NOT is_subtotal
GROUP BY cvegeo
