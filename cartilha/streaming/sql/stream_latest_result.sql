SELECT nu_ano_avaliacao, sg_uf, co_municipio, id_aluno, id_escola, vl_proficiencia_lp, in_alfabetizado,
       id_evento, ts_envio, count(*) OVER (PARTITION BY id_aluno, nu_ano_avaliacao) AS deliveries
FROM eventos
WHERE id_aluno IS NOT NULL AND nu_ano_avaliacao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_aluno, nu_ano_avaliacao ORDER BY ts_envio DESC, id_evento DESC) = 1
