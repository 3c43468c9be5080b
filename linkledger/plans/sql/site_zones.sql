SELECT * FROM (VALUES
    ('MLA', 'America/Argentina/Buenos_Aires'),
    ('MLB', 'America/Sao_Paulo'),
    ('MLM', 'America/Mexico_City'),
    ('MCO', 'America/Bogota')
) AS sites(site, zone)
