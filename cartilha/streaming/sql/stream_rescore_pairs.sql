WITH scored AS (SELECT * FROM eventos WHERE vl_proficiencia_lp BETWEEN 400 AND 950)
SELECT a.id_evento AS first_event, b.id_evento AS second_event, id_aluno, nu_ano_avaliacao,
       b.vl_proficiencia_lp - a.vl_proficiencia_lp AS score_change,
       (a.vl_proficiencia_lp >= 743) != (b.vl_proficiencia_lp >= 743) AS crossed_cutoff
FROM scored a JOIN scored b USING (id_aluno, nu_ano_avaliacao)
WHERE a.vl_proficiencia_lp != b.vl_proficiencia_lp
  AND b.ts_envio > a.ts_envio AND b.ts_envio <= a.ts_envio + INTERVAL 7 DAY
