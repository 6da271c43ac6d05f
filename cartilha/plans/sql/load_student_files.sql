SELECT id_arquivo, nu_linha,
       cells['id_aluno']::BIGINT AS id_aluno, cells['nu_ano_avaliacao']::INT AS nu_ano_avaliacao,
       cells['sg_uf'] AS sg_uf, cells['co_municipio']::BIGINT AS co_municipio,
       cells['id_escola']::BIGINT AS id_escola, cells['tp_dependencia']::INT AS tp_dependencia,
       cells['tp_serie']::INT AS tp_serie, cells['in_presenca_lp']::INT AS in_presenca_lp,
       cells['in_preenchimento_lp']::INT AS in_preenchimento_lp,
       cells['vl_proficiencia_lp']::DOUBLE AS vl_proficiencia_lp, cells['in_alfabetizado']::DOUBLE AS in_alfabetizado,
       cells['tx_observacao'] AS tx_observacao, cells['co_caderno'] AS co_caderno
FROM (SELECT id_arquivo, nu_linha, map_from_entries(list((column_name, cell))) AS cells
      FROM $student_file_cells
      GROUP BY id_arquivo, nu_linha
      HAVING count(*) FILTER (is_bad) = 0)
