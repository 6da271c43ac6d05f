WITH first_rows AS (
    SELECT DISTINCT id_municipio, serie, rede, if(isnan(COLUMNS('^(taxa|media|proporcao)_.*')), NULL, COLUMNS('^(taxa|media|proporcao)_.*')) AS "\0"
    FROM municipio WHERE ano = 2024
),
second_rows AS (
    SELECT DISTINCT id_municipio, serie, rede, if(isnan(COLUMNS('^(taxa|media|proporcao)_.*')), NULL, COLUMNS('^(taxa|media|proporcao)_.*')) AS "\0"
    FROM municipio_reenvio WHERE ano = 2024
),
differing AS (
    SELECT DISTINCT [id_municipio, rede] AS key
    FROM ((FROM first_rows EXCEPT FROM second_rows) UNION ALL (FROM second_rows EXCEPT FROM first_rows))
)
SELECT id_municipio, rede,
       CASE WHEN bool_and(is_new) THEN 'added' WHEN NOT bool_or(is_new) THEN 'removed' ELSE 'changed' END AS status,
       count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       max(taxa_alfabetizacao) FILTER (NOT is_new) AS old_rate, max(taxa_alfabetizacao) FILTER (is_new) AS new_rate
FROM (SELECT *, false AS is_new FROM first_rows UNION ALL SELECT *, true FROM second_rows)
JOIN differing ON key IS NOT DISTINCT FROM [id_municipio, rede]
GROUP BY id_municipio, rede
