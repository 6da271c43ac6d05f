SELECT id_municipio, rede, n1 AS students_2023, n2 AS students_2024, 100 * (k2 / n2 - k1 / n1) AS rate_change,
       CASE WHEN p NOT IN (0, 1) THEN (k2 / n2 - k1 / n1) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z,
       CASE WHEN z > 1.96 THEN 'up' WHEN z < -1.96 THEN 'down' ELSE 'unclear' END AS verdict
FROM (SELECT *, (k1 + k2) / (n1 + n2) AS p FROM $unit_counts WHERE n1 > 0 AND n2 > 0)
