-- Distinct students outside private schools, tested or not, under silver names.
SELECT DISTINCT
    id_aluno, nu_ano_avaliacao AS ano, sg_uf AS sigla_uf, co_municipio AS id_municipio, id_escola,
    CASE tp_dependencia WHEN 1 THEN 'Federal' WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal' END AS rede,
    tp_serie AS serie, in_presenca_lp, in_preenchimento_lp, vl_proficiencia_lp,
    in_alfabetizado, tx_observacao
FROM $bronze_students
WHERE tp_dependencia IS DISTINCT FROM 4
