SELECT DISTINCT
    table_name, id_municipio, sigla_uf, ano, rede,
    if(isnan(COLUMNS('^meta_alfabetizacao_.*')::DOUBLE), NULL, COLUMNS('^meta_alfabetizacao_.*')::DOUBLE) AS "\0"
FROM (SELECT 'meta_municipio' AS table_name, * FROM meta_municipio
      UNION ALL BY NAME SELECT 'meta_uf' AS table_name, * FROM meta_uf
      UNION ALL BY NAME SELECT 'meta_brasil' AS table_name, * FROM meta_brasil)
WHERE ano IN (2023, 2024)
