SELECT format('{:0>2}{:0>3}{:0>4}{:0>4}', entidad, mun, loc, ageb) AS cvegeo, format('{:0>4}', ageb) AS ageb,
    coalesce(format('{:0>3}', mza) = '000', false) AS is_subtotal,
    try_cast(regexp_extract(
        COLUMNS('^(pobtot|graproes|vivtot|vph_inter)$'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf) *$', 1
    ) AS DOUBLE) AS "\1"
FROM census_blocks
WHERE cvegeo IS NOT NULL
