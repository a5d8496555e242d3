SELECT CAST(row_number() OVER (ORDER BY round(f.num_negocios, 6) DESC, unit_fid) AS INT) AS rank_no, unit_fid,
    nombre_unidad_territorial, round_even(f.num_negocios, 0) AS num_negocios,
    CAST(trunc(sum(f.num_negocios) OVER ()) AS BIGINT) AS total_negocios, avg(indice_diversidad) OVER () AS mean_diversidad
FROM build_unit_features f
QUALIFY rank_no <= 5
