SELECT *, vl_proficiencia_lp AS score FROM $public_students WHERE vl_proficiencia_lp IS NOT NULL
