SELECT id_denue, snapshot, lat AS latitud, lon AS longitud,
    format('{:0>4}', split_part(cve_ageb, '.', 1)) AS cve_ageb, codigo_postal, cve_scian, band AS estrato_personal
FROM parsed_businesses
LEFT JOIN (
    SELECT band, unnest(spellings) AS spelling
    FROM (VALUES
        ('0-5', ['1', '0 a 5 personas']),
        ('6-10', ['2', '6 a 10 personas']),
        ('11-30', ['3', '11 a 30 personas']),
        ('31-50', ['4', '31 a 50 personas']),
        ('51-100', ['5', '51 a 100 personas']),
        ('101-250', ['6', '101 a 250 personas']),
        ('251 y más', ['7', '251 y mas personas', '251 y más personas']),
        ('No especificado', ['13', 'no especificado'])
    ) bands (band, spellings)
) ON spelling = lower(personal_ocupado_estrato)
WHERE outcome = 'kept'
