SELECT *
FROM (VALUES ('alunos', 12), ('municipio', 15), ('uf', 15),
             ('meta_municipio', 10), ('meta_uf', 10), ('meta_brasil', 9)) t(table_name, column_count)
