SELECT id_municipio, rede, max(COLUMNS('^meta_alfabetizacao_.*')) AS "\0"
FROM $silver_municipal_targets
WHERE ano = 2024
GROUP BY id_municipio, rede
