WITH students AS (SELECT * FROM $published_students WHERE sigla_uf IS NOT NULL),
metrics AS (
    SELECT ano, sigla_uf, rede,
           round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS taxa_real_calculada,
           round_even(sum((vl_proficiencia_lp * 2 ** 44)::HUGEINT)::DOUBLE / 2 ** 44
                      / count(vl_proficiencia_lp) * 100, 0) / 100 AS media_proficiencia_lp,
           count(id_aluno) AS total_alunos_avaliados
    FROM (SELECT * FROM students
          UNION ALL SELECT * REPLACE ('Pública' AS rede) FROM students WHERE students.rede != 'Federal')
    GROUP BY ALL
),
spread AS (
    SELECT ano, sigla_uf, rede, max(rate) AS best, min(rate) AS worst
    FROM students JOIN $municipal_rates USING (ano, id_municipio, rede)
    GROUP BY ALL
)
SELECT metrics.*,
       taxa_alfabetizacao AS uf_taxa_alfabetizacao, media_portugues AS uf_media_portugues,
       meta_alfabetizacao_2024 AS meta_uf_alf_2024, meta_alfabetizacao_2030 AS meta_uf_alf_2030,
       round_even((taxa_real_calculada - meta_alfabetizacao_2024) * 100, 0) / 100 + 0.0 AS gap_meta_2024,
       best AS max_taxa_municipio, worst AS min_taxa_municipio,
       round_even((best - worst) * 100, 0) / 100 AS desigualdade_interna
FROM metrics
LEFT JOIN $silver_state_results USING (ano, sigla_uf, rede)
LEFT JOIN $silver_targets USING (ano, sigla_uf, rede)
LEFT JOIN spread USING (ano, sigla_uf, rede)
