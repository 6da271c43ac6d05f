SELECT * FROM $tested_students WHERE rede IS NOT NULL
