-- Students and unrounded rate of the public network per year, state and municipality.
SELECT ano, sigla_uf, id_municipio, count(*) AS students, count(*) FILTER (in_alfabetizado = 1) AS literate,
       100 * literate / students AS rate
FROM $public_students
WHERE sigla_uf IS NOT NULL AND id_municipio IS NOT NULL
GROUP BY ano, sigla_uf, id_municipio
