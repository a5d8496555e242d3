SELECT unit_fid, zone_fid, cve_unidad_territorial, cvegeo, fragmento_area, w AS peso_area,
    w * pob_total AS pob_total_pond, w * viviendas_totales AS viviendas_totales_pond,
    w * viv_con_internet AS viv_con_internet_pond, w * num_negocios AS num_negocios_pond,
    w * indice_diversidad AS indice_diversidad_pond, w * pob_total * escolaridad_promedio AS escolaridad_x_pob
FROM pooled_fragments
WHERE business_key = 'cve_ageb'
