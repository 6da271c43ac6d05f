SELECT table_name, nu_ano_avaliacao AS ano,
       coalesce(NOT isnan(vl_proficiencia_lp), false) AS has_score,
       CASE in_alfabetizado WHEN 0 THEN 0 WHEN 1 THEN 1 END AS supplied,
       coalesce(vl_proficiencia_lp >= 743 AND NOT isnan(vl_proficiencia_lp), false)::INT AS derived,
       count(*) AS row_count
FROM (SELECT 'alunos' AS table_name, * FROM alunos UNION ALL BY NAME SELECT 'eventos' AS table_name, * FROM eventos)
GROUP BY ALL
