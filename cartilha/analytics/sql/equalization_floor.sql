-- Tries each municipal rate as the floor; those that still fall short mark the places to lift.
WITH places AS (
    SELECT * FROM $public_places
    JOIN (SELECT sigla_uf, least(max(meta_alfabetizacao_2030), 100) AS target FROM $silver_targets
          WHERE ano = 2024 AND rede = 'Pública' AND meta_alfabetizacao_2030 IS NOT NULL GROUP BY sigla_uf) USING (sigla_uf)
    WHERE ano = 2024
),
tried AS (
    SELECT *, (SELECT sum(o.students * greatest(o.rate, p.rate)) / sum(o.students) FROM places o
               WHERE o.sigla_uf = p.sigla_uf) < target - 1e-9 AS is_lifted
    FROM places p
),
floors AS (
    SELECT sigla_uf,
           coalesce((sum(target * students) - 100 * sum(if(is_lifted, 0, literate))) / sum(students) FILTER (is_lifted), 0) AS level
    FROM tried GROUP BY sigla_uf
)
SELECT sigla_uf, id_municipio, students, round(rate, 6) AS rate, round(level, 6) AS floor_rate,
       round(students * greatest(level - places.rate, 0) / 100, 6) AS extra_literate
FROM places JOIN floors USING (sigla_uf)
