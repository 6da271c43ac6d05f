SELECT window_start, sg_uf, count(*) AS events,
       100 * count(*) FILTER (vl_proficiencia_lp >= 743) / events AS rate, avg(vl_proficiencia_lp) AS mean_score
FROM (SELECT *, ts_envio::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM eventos)
WHERE sg_uf IS NOT NULL AND vl_proficiencia_lp BETWEEN 400 AND 950
GROUP BY window_start, sg_uf
