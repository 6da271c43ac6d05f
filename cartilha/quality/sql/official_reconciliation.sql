WITH students AS $public_students,
computed AS (
    SELECT ano, id_municipio, rede, count(*) AS students,
           round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS computed_rate
    FROM (SELECT * FROM students UNION ALL SELECT * REPLACE ('Pública' AS rede) FROM students)
    GROUP BY ALL
)
SELECT DISTINCT ano, id_municipio, rede, taxa_alfabetizacao AS official_rate, computed.students, computed_rate,
       round_even((computed_rate - official_rate) * 100, 0) / 100 + 0.0 AS difference, abs(difference) > 5 AS suspect
FROM computed JOIN $silver_municipal_results USING (ano, id_municipio, rede)
WHERE taxa_alfabetizacao IS NOT NULL
