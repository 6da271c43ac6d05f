SELECT table_name,
       row_number() OVER (PARTITION BY table_name ORDER BY id_aluno, id_municipio, sigla_uf, rede, ano)::INT AS example_no,
       id_aluno, id_municipio, sigla_uf, rede, ano
FROM (SELECT * FROM $silver_keys
      QUALIFY count(*) OVER (PARTITION BY table_name, id_aluno, id_municipio, sigla_uf, rede, ano) > 1)
QUALIFY example_no <= 6
