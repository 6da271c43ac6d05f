SELECT id_aluno, ano, id_municipio, score,
       100 * cume_dist() OVER (PARTITION BY ano ORDER BY score) AS national_percentile,
       if(id_municipio IS NULL, NULL, 100 * cume_dist() OVER (PARTITION BY ano, id_municipio ORDER BY score))
           AS municipal_percentile
FROM $scored_students
