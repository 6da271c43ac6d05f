SELECT ano, id_municipio, rede, count(*) AS enrolled,
       count(in_alfabetizado) FILTER (in_presenca_lp = 1) AS tested,
       count(*) FILTER (in_presenca_lp = 1 AND in_alfabetizado = 1) AS literate,
       100 * tested / enrolled AS participation, 100 * literate / enrolled AS rate_low,
       100 * (literate + enrolled - tested) / enrolled AS rate_high
FROM $enrolled_students
WHERE id_municipio IS NOT NULL AND rede IS NOT NULL
GROUP BY ano, id_municipio, rede
