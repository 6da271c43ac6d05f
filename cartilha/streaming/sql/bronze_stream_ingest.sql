SELECT id_evento, nu_ano_avaliacao, sg_uf, co_municipio, id_aluno, id_escola, vl_proficiencia_lp, in_alfabetizado,
       year(ts_chegada)::INT AS year, strftime(ts_chegada, '%m') AS month,
       strftime(ts_chegada, '%Y%m%d_%H%M%S_%f') AS arrival_stamp
FROM eventos
