SELECT id_denue, snapshot, latitud, longitud, cve_scian, estrato_personal, cve_ageb, codigo_postal,
    count(*) OVER (PARTITION BY id_denue, snapshot) AS n_records
FROM clean_businesses
WHERE id_denue IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_denue, snapshot
    ORDER BY latitud DESC, longitud DESC, cve_scian DESC NULLS LAST, estrato_personal DESC NULLS LAST,
        cve_ageb DESC, codigo_postal DESC NULLS LAST) = 1
