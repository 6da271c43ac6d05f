WITH students AS $silver_students,
results AS (
    SELECT DISTINCT delivery, id_municipio, ano, serie,
           CASE rede WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal' WHEN 5 THEN 'Pública' END AS network,
           if(isnan(COLUMNS('^(taxa|media|proporcao)_.*')), NULL, COLUMNS('^(taxa|media|proporcao)_.*'))
    FROM (SELECT 'municipio' AS delivery, * FROM municipio
          UNION ALL BY NAME SELECT 'municipio_reenvio' AS delivery, * FROM municipio_reenvio)
    WHERE ano IN (2023, 2024) AND rede IS DISTINCT FROM 0
),
repeated AS (
    SELECT delivery, count(*) - 1 AS surplus,
           (SELECT count(*) FROM students s
            WHERE s.ano = r.ano AND s.id_municipio IS NOT DISTINCT FROM r.id_municipio
              AND s.rede IS NOT DISTINCT FROM r.network) AS users
    FROM results r
    GROUP BY delivery, ano, id_municipio, network
    HAVING count(*) > 1
)
SELECT delivery, (SELECT count(*) FROM students) AS students,
       ((SELECT count(*) FROM students) + coalesce(sum(surplus * users), 0))::BIGINT AS joined_rows,
       count(surplus) AS repeated_keys, count(*) FILTER (users > 0) AS used_repeated_keys,
       used_repeated_keys = 0 AS published
FROM (VALUES ('municipio'), ('municipio_reenvio')) d(delivery) LEFT JOIN repeated USING (delivery)
GROUP BY delivery
