WITH RECURSIVE pupils AS MATERIALIZED (SELECT * FROM $public_students WHERE id_municipio IS NOT NULL),
schools AS MATERIALIZED (SELECT DISTINCT id_escola, id_municipio FROM pupils),
links AS MATERIALIZED (
    SELECT DISTINCT a.id_municipio AS here, b.id_municipio AS there FROM schools a JOIN schools b USING (id_escola)
),
reach(id_municipio, other) AS (
    SELECT id_municipio, id_municipio FROM schools
    UNION SELECT id_municipio, there FROM reach JOIN links ON other = here
),
members AS (SELECT id_municipio, min(other) AS area_id, count(*) AS area_size FROM reach GROUP BY id_municipio),
areas AS (
    SELECT area_id, 100 * avg((in_alfabetizado = 1)::INT) FILTER (ano = 2023) AS area_rate_2023,
           100 * avg((in_alfabetizado = 1)::INT) FILTER (ano = 2024) AS area_rate_2024
    FROM pupils JOIN members USING (id_municipio)
    GROUP BY area_id
)
SELECT * FROM members JOIN areas USING (area_id)
