SELECT CASE grouping(sigla_uf, id_municipio) WHEN 0 THEN 'municipio' WHEN 1 THEN 'uf' ELSE 'brasil' END AS nivel,
       ano, sigla_uf, id_municipio, pool AS rede,
       count(*) AS students, count(*) FILTER (in_alfabetizado = 1) AS literate,
       100 * literate / students AS rate, avg(vl_proficiencia_lp) AS mean_score
FROM (SELECT *, unnest(if(rede = 'Federal', [rede, 'Total'], [rede, 'Pública', 'Total'])) AS pool
      FROM $rated_students WHERE sigla_uf IS NOT NULL AND id_municipio IS NOT NULL)
GROUP BY ano, pool, ROLLUP (sigla_uf, id_municipio)
