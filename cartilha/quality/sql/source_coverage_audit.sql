SELECT ano, id_municipio, coalesce(n, 0) AS students,
       coalesce(published, false) AS has_result, coalesce(agreed, false) AS has_target
FROM (SELECT ano, id_municipio, count(*) AS n FROM $tested_students WHERE rede = 'Municipal' GROUP BY ALL)
FULL JOIN (SELECT DISTINCT ano, id_municipio, true AS published FROM $silver_municipal_results
           WHERE rede = 'Municipal' AND taxa_alfabetizacao IS NOT NULL) USING (ano, id_municipio)
FULL JOIN (SELECT DISTINCT ano, id_municipio, true AS agreed FROM $silver_municipal_targets
           WHERE rede = 'Municipal' AND meta_alfabetizacao_2024 IS NOT NULL) USING (ano, id_municipio)
WHERE id_municipio IS NOT NULL AND NOT (students > 0 AND has_result AND has_target)
