WITH schools AS (
    SELECT ano, sigla_uf, id_escola, count(*) AS students, avg(score) AS mean_score,
           median(mean_score) OVER (PARTITION BY ano, sigla_uf) AS state_median
    FROM $scored_students
    WHERE sigla_uf IS NOT NULL AND id_escola IS NOT NULL
    GROUP BY ano, sigla_uf, id_escola
    HAVING students >= 10
)
SELECT *, 0.6745 * (mean_score - state_median)
          / nullif(median(abs(mean_score - state_median)) OVER (PARTITION BY ano, sigla_uf), 0) AS robust_z
FROM schools
QUALIFY abs(robust_z) > 3.5
