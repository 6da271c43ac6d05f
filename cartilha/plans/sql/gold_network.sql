SELECT ano, rede,
       round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS taxa_real_calculada,
       round_even(fsum(vl_proficiencia_lp) / count(vl_proficiencia_lp) * 100, 0) / 100 AS media_proficiencia_lp,
       count(id_aluno) AS total_alunos_avaliados
FROM $published_students
GROUP BY ALL
