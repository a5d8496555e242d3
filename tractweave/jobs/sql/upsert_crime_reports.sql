SELECT *
FROM (
    SELECT report_id, received_at, fecha_hecho, categoria_delito,
        if(isnan(latitud), NULL, latitud) AS latitud, if(isnan(longitud), NULL, longitud) AS longitud
    FROM crime_reports
)
QUALIFY row_number() OVER (
    PARTITION BY report_id
    ORDER BY received_at DESC, categoria_delito DESC NULLS LAST, latitud DESC NULLS LAST,
        longitud DESC NULLS LAST, fecha_hecho DESC NULLS LAST) = 1
