SELECT * REPLACE (if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp,
                  if(isnan(in_alfabetizado), NULL, in_alfabetizado) AS in_alfabetizado)
FROM alunos_reenvio
WHERE nu_ano_avaliacao IN (2023, 2024)
