WITH places AS (
    SELECT sigla_uf, id_municipio, count(*) AS students, count(*) FILTER (in_alfabetizado = 1) AS literate,
           meta_alfabetizacao_2024 AS target,
           ceil(round(target * 100)::BIGINT * students / 10000)::BIGINT - literate AS shortfall
    FROM $silver_students JOIN $targets_in_force USING (id_municipio, rede)
    WHERE ano = 2024 AND rede = 'Municipal' AND sigla_uf IS NOT NULL
    GROUP BY sigla_uf, id_municipio, meta_alfabetizacao_2024
)
SELECT sigla_uf, row_number() OVER (PARTITION BY sigla_uf ORDER BY shortfall DESC, id_municipio)::INT AS priority,
       id_municipio, students, literate, target, shortfall
FROM places
WHERE shortfall > 0
QUALIFY priority <= 10
