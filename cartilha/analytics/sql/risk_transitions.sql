SELECT sigla_uf, rede,
       CASE WHEN n1 = 0 THEN 'untested' WHEN rate_2023 < 50 THEN 'at_risk' ELSE 'ok' END AS status_2023,
       CASE WHEN n2 = 0 THEN 'untested' WHEN rate_2024 < 50 THEN 'at_risk' ELSE 'ok' END AS status_2024,
       count(*) AS municipalities, sum(n2)::BIGINT AS students_2024
FROM $unit_counts LEFT JOIN $unit_states USING (id_municipio, rede)
GROUP BY ALL
