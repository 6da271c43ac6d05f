SELECT 'indicadores_municipio' AS table_name, count(*) AS row_count, 19 AS column_count,
       count(*) FILTER (flag_risco = 1) AS at_risk, NULL::BIGINT AS improved, NULL::BIGINT AS not_improved
FROM $gold_municipality
UNION ALL SELECT 'indicadores_uf', count(*), 14, NULL, NULL, NULL FROM $gold_state
UNION ALL SELECT 'indicadores_rede', count(*), 5, NULL, NULL, NULL FROM $gold_network
UNION ALL
SELECT 'evolucao_temporal', count(*), 9, NULL, count(*) FILTER (melhorou = 1), count(*) FILTER (melhorou = 0)
FROM $gold_evolution
