SELECT * FROM $silver_students WHERE rede IS NOT NULL
