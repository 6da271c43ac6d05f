WITH pupils AS (
    SELECT *, 100 * (in_alfabetizado = 1)::INT AS points FROM $public_students WHERE id_municipio IS NOT NULL
),
states AS (
    SELECT ano, sigla_uf, avg(points) FILTER (rede = 'Estadual') - avg(points) FILTER (rede = 'Municipal') AS overall
    FROM pupils GROUP BY ano, sigla_uf
),
places AS (
    SELECT ano, sigla_uf, count(*) FILTER (rede = 'Estadual') * count(*) FILTER (rede = 'Municipal') / count(*) AS weight,
           avg(points) FILTER (rede = 'Estadual') - avg(points) FILTER (rede = 'Municipal') AS gap
    FROM pupils GROUP BY ano, sigla_uf, id_municipio
)
SELECT ano, sigla_uf, round(overall, 6) + 0.0 AS raw_gap, count(gap) AS paired_municipalities,
       round(sum(weight * gap) / sum(weight), 6) + 0.0 AS paired_gap
FROM states JOIN places USING (ano, sigla_uf)
WHERE overall IS NOT NULL
GROUP BY ano, sigla_uf, overall
