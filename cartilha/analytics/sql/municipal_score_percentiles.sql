SELECT ano, id_municipio, count(*) AS students,
       quantile_cont(score, 0.1) AS p10, quantile_cont(score, 0.25) AS p25, quantile_cont(score, 0.5) AS p50,
       quantile_cont(score, 0.75) AS p75, quantile_cont(score, 0.9) AS p90
FROM $scored_students
WHERE id_municipio IS NOT NULL
GROUP BY ano, id_municipio
