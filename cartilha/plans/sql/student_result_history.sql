WITH offered AS (
    SELECT DISTINCT id_aluno, nu_ano_avaliacao, ts_reenvio,
           struct_pack(sg_uf, co_municipio, id_escola, tp_dependencia, in_presenca_lp, in_preenchimento_lp,
                       vl_proficiencia_lp, in_alfabetizado) AS result
    FROM (FROM $bronze_students
          UNION ALL BY NAME
          FROM $raw_corrections
          QUALIFY id_reenvio = max(id_reenvio) OVER (PARTITION BY id_aluno, nu_ano_avaliacao, ts_reenvio))
    WHERE id_aluno IS NOT NULL
),
changes AS (
    SELECT id_aluno, nu_ano_avaliacao, ts_reenvio, list(result) AS results
    FROM offered
    GROUP BY id_aluno, nu_ano_avaliacao, ts_reenvio
    QUALIFY results IS DISTINCT FROM
            lag(results) OVER (PARTITION BY id_aluno, nu_ano_avaliacao ORDER BY ts_reenvio NULLS FIRST)
)
SELECT id_aluno, nu_ano_avaliacao, (count(ts_reenvio) OVER in_time)::INT AS version,
       ts_reenvio AS valid_from, lead(ts_reenvio) OVER in_time AS valid_to, unnest(results, recursive := true)
FROM changes
WINDOW in_time AS (PARTITION BY id_aluno, nu_ano_avaliacao ORDER BY ts_reenvio NULLS FIRST)
