-- The state that most students of a municipality's network name.
SELECT id_municipio, rede, sigla_uf
FROM $rated_students
WHERE sigla_uf IS NOT NULL
GROUP BY id_municipio, rede, sigla_uf
QUALIFY row_number() OVER (PARTITION BY id_municipio, rede ORDER BY count(*) DESC, sigla_uf) = 1
