SELECT nu_ano_avaliacao AS ano, co_municipio AS id_municipio,
       ['Federal', 'Estadual', 'Municipal'][tp_dependencia] AS rede,
       count(*) FILTER (action IS NULL) AS students_before,
       count(*) FILTER (action IS NULL AND in_alfabetizado = 1) AS literate_before,
       count(action) AS students_after,
       count(action) FILTER (in_alfabetizado = 1) AS literate_after,
       100 * literate_after / nullif(students_after, 0) AS rate_after
FROM (SELECT DISTINCT * FROM $bronze_students UNION ALL BY NAME SELECT DISTINCT * FROM $corrected_students)
WHERE in_presenca_lp = 1 AND in_alfabetizado IS NOT NULL AND tp_dependencia IN (1, 2, 3) AND co_municipio IS NOT NULL
GROUP BY nu_ano_avaliacao, co_municipio, tp_dependencia
HAVING students_before != students_after OR literate_before != literate_after
