SELECT table_name, count(ano) AS row_count, 0::BIGINT AS duplicate_rows,
       count(ano) - count(DISTINCT (id_aluno, id_municipio, sigla_uf, rede, ano)) FILTER (ano IS NOT NULL) AS duplicate_keys
FROM $source_tables LEFT JOIN $silver_keys USING (table_name)
GROUP BY table_name
