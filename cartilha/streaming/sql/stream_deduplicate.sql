-- Within one micro-batch, the lowest delivery number stands for a send.
SELECT min(id_evento) AS id_evento, ts_envio, nu_ano_avaliacao, sg_uf, co_municipio, id_aluno, id_escola,
       if(isnan(vl_proficiencia_lp), NULL, vl_proficiencia_lp) AS vl_proficiencia_lp, in_alfabetizado
FROM eventos
GROUP BY ALL
