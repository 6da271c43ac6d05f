SELECT * FROM $raw_students WHERE nu_ano_avaliacao IN (2023, 2024)
