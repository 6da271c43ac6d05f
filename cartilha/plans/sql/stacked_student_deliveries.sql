SELECT 'alunos' AS delivery, * FROM $bronze_students
UNION ALL BY NAME SELECT 'alunos_reenvio' AS delivery, * FROM $raw_corrections
