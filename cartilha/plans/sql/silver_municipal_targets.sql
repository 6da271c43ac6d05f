SELECT * EXCLUDE (table_name, sigla_uf) FROM $silver_targets WHERE table_name = 'meta_municipio'
