WITH raw(table_name, ano, in_network, is_present, lacks_outcome) AS (
    SELECT 'alunos', nu_ano_avaliacao, tp_dependencia IS DISTINCT FROM 4, in_presenca_lp = 1, in_alfabetizado IS NULL
    FROM $raw_students
    UNION ALL SELECT 'municipio', ano, rede IS DISTINCT FROM 0, true, false FROM municipio
    UNION ALL SELECT 'uf', ano, rede IS DISTINCT FROM 0, true, false FROM uf
    UNION ALL SELECT 'meta_municipio', ano, true, true, false FROM meta_municipio
    UNION ALL SELECT 'meta_uf', ano, true, true, false FROM meta_uf
    UNION ALL SELECT 'meta_brasil', ano, true, true, false FROM meta_brasil
),
funnel AS (
    SELECT table_name, count(ano) AS bronze_rows,
           count(*) FILTER (in_network) AS after_network,
           count(*) FILTER (in_network AND is_present) AS after_presence,
           count(*) FILTER (in_network AND is_present AND lacks_outcome) AS rejected
    FROM $source_tables LEFT JOIN (SELECT * FROM raw WHERE ano IN (2023, 2024)) USING (table_name)
    GROUP BY ALL
)
SELECT funnel.*, after_presence - rejected - coalesce(kept, 0) AS duplicates_removed, coalesce(kept, 0) AS silver_rows
FROM funnel LEFT JOIN (SELECT table_name, count(*) AS kept FROM $silver_keys GROUP BY ALL) USING (table_name)
