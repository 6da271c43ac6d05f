SELECT delivery, count(in_presenca_lp) AS checked_rows,
       checked_rows - count(in_alfabetizado) AS missing_outcomes, missing_outcomes = 0 AS published
FROM (VALUES ('alunos'), ('alunos_reenvio')) d(delivery)
LEFT JOIN (SELECT * FROM $stacked_student_deliveries WHERE in_presenca_lp = 1 AND tp_dependencia IS DISTINCT FROM 4)
    USING (delivery)
GROUP BY delivery
