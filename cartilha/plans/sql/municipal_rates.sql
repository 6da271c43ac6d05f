-- The published rate of each year, municipality and network.
SELECT ano, id_municipio, rede, round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS rate
FROM $published_students
WHERE id_municipio IS NOT NULL
GROUP BY ALL
