SELECT ano, id_municipio, rede,
       count(DISTINCT [sigla_uf]) AS states, coalesce(any_value(matches), 0) AS target_rows, count(*) AS copies
FROM $gold_municipality
LEFT JOIN (SELECT ano, id_municipio, rede, count(*) AS matches FROM $silver_municipal_targets GROUP BY ALL)
    USING (ano, id_municipio, rede)
GROUP BY ano, id_municipio, rede
HAVING copies > 1
