WITH pupils AS $published_students,
members AS (
    SELECT *, unnest(['best', 'worst']) AS extreme
    FROM (SELECT DISTINCT ano, sigla_uf, id_municipio, rede FROM pupils WHERE sigla_uf IS NOT NULL)
    JOIN $municipal_rates USING (ano, id_municipio, rede)
    JOIN (SELECT ano, id_municipio, rede, count(id_aluno) AS students FROM pupils GROUP BY ALL)
        USING (ano, id_municipio, rede)
)
SELECT ano, sigla_uf, rede, extreme, id_municipio, rate, students
FROM members
QUALIFY row_number() OVER (PARTITION BY ano, sigla_uf, rede, extreme
                           ORDER BY if(extreme = 'best', -rate, rate), id_municipio) = 1
