-- One row per cell of the six raw tables in the programme's years, with the value as text.
WITH records AS (
    SELECT 'alunos' AS table_name, nu_ano_avaliacao AS year, to_json(t) AS record FROM (SELECT COLUMNS(*)::VARCHAR FROM alunos) t
    UNION ALL SELECT 'municipio', ano, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM municipio) t
    UNION ALL SELECT 'uf', ano, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM uf) t
    UNION ALL SELECT 'meta_municipio', ano, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM meta_municipio) t
    UNION ALL SELECT 'meta_uf', ano, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM meta_uf) t
    UNION ALL SELECT 'meta_brasil', ano, to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM meta_brasil) t
)
SELECT table_name, year::INT AS year, entry.key AS column_name,
       column_name IN ('sg_uf', 'sigla_uf', 'tx_observacao') OR (column_name = 'rede' AND table_name LIKE 'meta%') AS is_text,
       CASE WHEN is_text OR entry.value != 'nan' THEN entry.value END AS cell
FROM (SELECT *, unnest(map_entries(record::MAP(VARCHAR, VARCHAR))) AS entry FROM records WHERE year IN ('2023', '2024'))
