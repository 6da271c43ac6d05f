WITH labels AS (SELECT id_municipio, sigla_uf, count(*) AS students FROM $silver_students GROUP BY ALL),
homes AS (
    SELECT id_municipio, first(sigla_uf ORDER BY students DESC, sigla_uf) AS home_state
    FROM labels WHERE sigla_uf IS NOT NULL GROUP BY id_municipio
)
SELECT *, CASE WHEN sigla_uf IS NULL THEN 'missing'
               WHEN upper(trim(sigla_uf)) = upper(trim(home_state)) THEN 'spelling'
               ELSE 'other_state' END AS fault
FROM labels JOIN homes USING (id_municipio)
WHERE sigla_uf IS DISTINCT FROM home_state
