WITH places AS $public_places,
paired AS (
    SELECT sigla_uf, a.rate AS r1, b.rate AS r2,
           a.students / sum(a.students) OVER (PARTITION BY sigla_uf) AS s1,
           b.students / sum(b.students) OVER (PARTITION BY sigla_uf) AS s2
    FROM places a JOIN places b USING (sigla_uf, id_municipio)
    WHERE a.ano = 2023 AND b.ano = 2024
)
SELECT sigla_uf, count(*) AS municipalities, round(sum(r1 * s1), 6) AS rate_2023, round(sum(r2 * s2), 6) AS rate_2024,
       round(sum((r2 - r1) * (s1 + s2) / 2), 6) + 0.0 AS within_effect,
       round(sum((s2 - s1) * (r1 + r2) / 2), 6) + 0.0 AS mix_effect
FROM paired
GROUP BY sigla_uf
