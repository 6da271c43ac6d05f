SELECT sg_uf, tp_dependencia, count(*) AS row_count,
       count(*) FILTER (in_presenca_lp = 1) AS present, count(DISTINCT id_escola) AS schools
FROM alunos
WHERE nu_ano_avaliacao = 2024
GROUP BY ALL
