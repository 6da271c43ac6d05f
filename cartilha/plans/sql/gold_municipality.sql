WITH students AS $silver_integrated,
metrics AS (
    SELECT ano, id_municipio, rede,
           round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS taxa_real_calculada,
           -- Scaled to whole numbers, scores add up exactly, so small groups round the same way every time.
           round_even(sum((vl_proficiencia_lp * 2 ** 44)::HUGEINT)::DOUBLE / 2 ** 44
                      / count(vl_proficiencia_lp) * 100, 0) / 100 AS media_proficiencia_lp,
           count(id_aluno) AS total_alunos_avaliados,
           any_value(mun_taxa_alfabetizacao) AS mun_taxa_alfabetizacao
    FROM students
    WHERE id_municipio IS NOT NULL AND rede IS NOT NULL
    GROUP BY ALL
)
SELECT metrics.*, sigla_uf,
       COLUMNS('^meta_alfabetizacao_(.*)') AS "meta_mun_alf_\1",
       round_even((taxa_real_calculada - meta_alfabetizacao_2024) * 100, 0) / 100 + 0.0 AS gap_meta_2024,
       (taxa_real_calculada < 50)::BIGINT AS flag_risco,
       2030 - ano AS anos_restantes,
       round_even((meta_alfabetizacao_2030 - taxa_real_calculada) / (2030 - ano) * 100, 0) / 100 + 0.0
           AS crescimento_anual_necessario
FROM metrics
JOIN (SELECT DISTINCT id_municipio, sigla_uf FROM students) USING (id_municipio)
LEFT JOIN $silver_municipal_targets USING (ano, id_municipio, rede)
