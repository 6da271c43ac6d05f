SELECT ano, id_municipio, rede, count(*) AS students,
       100 * count(*) FILTER (score < 650) / students AS proporcao_aluno_nivel_0,
       100 * count(*) FILTER (score >= 650 AND score < 675) / students AS proporcao_aluno_nivel_1,
       100 * count(*) FILTER (score >= 675 AND score < 700) / students AS proporcao_aluno_nivel_2,
       100 * count(*) FILTER (score >= 700 AND score < 725) / students AS proporcao_aluno_nivel_3,
       100 * count(*) FILTER (score >= 725 AND score < 750) / students AS proporcao_aluno_nivel_4,
       100 * count(*) FILTER (score >= 750 AND score < 775) / students AS proporcao_aluno_nivel_5,
       100 * count(*) FILTER (score >= 775 AND score < 800) / students AS proporcao_aluno_nivel_6,
       100 * count(*) FILTER (score >= 800 AND score < 825) / students AS proporcao_aluno_nivel_7,
       100 * count(*) FILTER (score >= 825) / students AS proporcao_aluno_nivel_8
FROM $scored_students
WHERE id_municipio IS NOT NULL
GROUP BY ano, id_municipio, rede
