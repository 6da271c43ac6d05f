SELECT DISTINCT
    id_municipio, ano, serie,
    CASE rede WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal' WHEN 5 THEN 'Pública' END AS rede,
    if(isnan(COLUMNS('^(taxa|media|proporcao)_.*')), NULL, COLUMNS('^(taxa|media|proporcao)_.*')) AS "\0"
FROM municipio
WHERE ano IN (2023, 2024) AND municipio.rede IS DISTINCT FROM 0
