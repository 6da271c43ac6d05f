WITH schools AS (
    SELECT id_escola, tp_dependencia AS code FROM alunos WHERE tp_dependencia BETWEEN 1 AND 4
    GROUP BY id_escola, tp_dependencia
    QUALIFY row_number() OVER (PARTITION BY id_escola ORDER BY count(*) DESC, tp_dependencia) = 1
)
SELECT DISTINCT id_aluno, nu_ano_avaliacao AS ano, sg_uf AS sigla_uf, co_municipio AS id_municipio, id_escola,
       ['Federal', 'Estadual', 'Municipal'][code] AS rede, 1 AS in_presenca_lp, 1 AS in_preenchimento_lp,
       if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp, in_alfabetizado::BIGINT AS in_alfabetizado
FROM eventos LEFT JOIN schools USING (id_escola)
WHERE nu_ano_avaliacao IN (2025, 2026) AND in_alfabetizado IS NOT NULL AND code IS DISTINCT FROM 4
