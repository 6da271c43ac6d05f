SELECT ano, sigla_uf, count(*) AS students,
       round(avg((score - state_mean) ** 2), 6) AS total_variance,
       round(avg((municipal_mean - state_mean) ** 2), 6) AS between_municipalities,
       round(avg((school_mean - municipal_mean) ** 2), 6) AS between_schools,
       round(avg((score - school_mean) ** 2), 6) AS within_schools
FROM (SELECT *, avg(score) OVER (PARTITION BY ano, sigla_uf) AS state_mean,
             avg(score) OVER (PARTITION BY ano, sigla_uf, id_municipio) AS municipal_mean,
             avg(score) OVER (PARTITION BY ano, sigla_uf, id_municipio, id_escola) AS school_mean
      FROM $scored_students
      WHERE sigla_uf IS NOT NULL AND id_municipio IS NOT NULL AND id_escola IS NOT NULL)
GROUP BY ano, sigla_uf
