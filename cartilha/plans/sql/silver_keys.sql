-- The key columns of every row of the six silver tables.
SELECT 'alunos' AS table_name, id_aluno, ano FROM $silver_students
UNION ALL BY NAME SELECT 'municipio' AS table_name, id_municipio, rede, ano FROM $silver_municipal_results
UNION ALL BY NAME SELECT 'uf' AS table_name, sigla_uf, rede, ano FROM $silver_state_results
UNION ALL BY NAME SELECT table_name, id_municipio, sigla_uf, rede, ano FROM $silver_targets
