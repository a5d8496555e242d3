WITH scaled AS (
    SELECT unit_fid, measure_name,
        coalesce((figure - min(figure) OVER layer) / nullif(max(figure) OVER layer - min(figure) OVER layer, 0), 0) AS share
    FROM unit_values
    WINDOW layer AS (PARTITION BY measure_name)
)
SELECT f.unit_fid, cve_unidad_territorial, b.share AS densidad_negocios_norm, c.share AS tasa_delitos_km2_norm,
    b.share / (c.share + 0.1) AS indice_equilibrio,
    format('{:,}', CAST(pob_total AS BIGINT)) AS pob_total_str,
    format('{:,.1f}', escolaridad_promedio) AS escolaridad_promedio_str,
    format('{:,}', CAST(round_even(num_negocios, 0) AS BIGINT)) AS num_negocios_str,
    format('{:,.1f}', densidad_negocios) AS densidad_negocios_str,
    format('{:,.1f}', tasa_delitos_km2) AS tasa_delitos_km2_str,
    format('{:,.2f}', indice_equilibrio) AS indice_equilibrio_str
FROM build_unit_features f
JOIN scaled b ON b.unit_fid = f.unit_fid AND b.measure_name = 'densidad_negocios'
JOIN scaled c ON c.unit_fid = f.unit_fid AND c.measure_name = 'tasa_delitos_km2'
