-- The unrounded measures per unit key, under either `business_key`.
SELECT *, escolaridad_x_pob / (pob_total + 1e-6) AS escolaridad_promedio,
    100 * viv_con_internet / (viviendas_totales + 1e-6) AS porc_viv_con_internet
FROM (
    SELECT business_key, cve_unidad_territorial,
        sum(w * pob_total) AS pob_total,
        sum(w * viviendas_totales) AS viviendas_totales,
        sum(w * viv_con_internet) AS viv_con_internet,
        sum(w * pob_total * escolaridad_promedio) AS escolaridad_x_pob,
        sum(w * num_negocios) AS num_negocios,
        sum(w * indice_diversidad) AS indice_diversidad,
        sum(fragmento_area * densidad_negocios) / sum(fragmento_area) AS densidad_negocios,
        sum(fragmento_area * densidad_diversidad) / sum(fragmento_area) AS densidad_diversidad,
        sum(fragmento_area * tasa_delitos_km2) / sum(fragmento_area) AS tasa_delitos_km2
    FROM pooled_fragments
    WHERE cve_unidad_territorial IS NOT NULL
    GROUP BY ALL
)
