WITH cells AS (
    SELECT * FROM (SELECT id_aluno, ano, COLUMNS(* EXCLUDE (id_aluno, ano))::VARCHAR FROM $silver_students)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (id_aluno, ano))))
)
SELECT id_aluno, ano, row_count, list(name ORDER BY name) AS differing_columns
FROM (SELECT id_aluno, ano, name, count(*) AS row_count FROM cells
      GROUP BY id_aluno, ano, name HAVING count(DISTINCT [cell]) > 1)
GROUP BY ALL
