-- Each municipal network's students (n), literate students (k) and published rate in both years.
SELECT id_municipio, rede,
       count(*) FILTER (ano = 2023) AS n1, count(*) FILTER (ano = 2023 AND in_alfabetizado = 1) AS k1,
       count(*) FILTER (ano = 2024) AS n2, count(*) FILTER (ano = 2024 AND in_alfabetizado = 1) AS k2,
       round_even(avg(in_alfabetizado::DOUBLE) FILTER (ano = 2023) * 100 * 100, 0) / 100 AS rate_2023,
       round_even(avg(in_alfabetizado::DOUBLE) FILTER (ano = 2024) * 100 * 100, 0) / 100 AS rate_2024
FROM $rated_students
WHERE id_municipio IS NOT NULL
GROUP BY id_municipio, rede
