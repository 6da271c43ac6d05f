SELECT * FROM $enrolled_students WHERE in_presenca_lp = 1 AND in_alfabetizado IS NOT NULL
