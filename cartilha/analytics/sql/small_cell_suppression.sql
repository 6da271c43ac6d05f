WITH cells AS $indicator_rollup,
networks AS (
    SELECT *, coalesce(sum(students) FILTER (students < 10) OVER siblings, 0) AS in_small_cells,
           row_number() OVER (siblings ORDER BY students < 10, students, sigla_uf, id_municipio) = 1
               AND students >= 10 AND nivel != 'brasil' AS is_smallest_other
    FROM cells WHERE rede NOT IN ('Pública', 'Total')
    WINDOW siblings AS (PARTITION BY nivel, ano, rede, if(nivel = 'municipio', sigla_uf, NULL))
),
covers AS (FROM networks WHERE is_smallest_other AND in_small_cells BETWEEN 1 AND 9),
hidden AS (
    FROM networks n
    WHERE students < 10 OR is_smallest_other AND in_small_cells = 0 AND nivel = 'municipio'
      AND EXISTS (FROM covers c WHERE c.nivel = 'uf' AND c.ano = n.ano AND c.rede = n.rede AND c.sigla_uf = n.sigla_uf)
    UNION ALL FROM covers
)
SELECT nivel, ano, sigla_uf, id_municipio, rede, students, status,
       if(status = 'shown', rate, NULL) AS rate, if(status = 'shown', mean_score, NULL) AS mean_score,
       if(status = 'shown', (round_even(rate * 100, 0) < 5000)::BIGINT, NULL) AS flag_risco
FROM (
    SELECT *, CASE WHEN students < 10 THEN 'small'
                   WHEN EXISTS (FROM hidden h
                                WHERE h.ano = c.ano AND h.sigla_uf IS NOT DISTINCT FROM c.sigla_uf
                                  AND h.id_municipio IS NOT DISTINCT FROM c.id_municipio
                                  AND (c.rede IN (h.rede, 'Total') OR c.rede = 'Pública' AND h.rede != 'Federal'))
                   THEN 'complement' ELSE 'shown' END AS status
    FROM cells c
)
