SELECT * FROM $tested_students WHERE rede IN ('Estadual', 'Municipal')
