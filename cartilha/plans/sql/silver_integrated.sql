WITH official AS (
    SELECT * FROM $silver_municipal_results
    QUALIFY count(*) OVER (PARTITION BY ano, id_municipio, rede) = 1
)
SELECT s.*, o.taxa_alfabetizacao AS mun_taxa_alfabetizacao, o.media_portugues AS mun_media_portugues
FROM $silver_students s
LEFT JOIN official o
  ON s.ano = o.ano
 AND s.id_municipio IS NOT DISTINCT FROM o.id_municipio
 AND s.rede IS NOT DISTINCT FROM o.rede
