SELECT id_evento,
       CASE WHEN nu_ano_avaliacao IS NULL OR sg_uf IS NULL OR co_municipio IS NULL OR id_aluno IS NULL
              OR id_escola IS NULL OR vl_proficiencia_lp IS NULL OR isnan(vl_proficiencia_lp)
              OR in_alfabetizado IS NULL THEN 'missing_field'
            WHEN nu_ano_avaliacao NOT IN (2025, 2026) THEN 'bad_year'
            WHEN vl_proficiencia_lp NOT BETWEEN 400 AND 950 THEN 'bad_score'
            WHEN in_alfabetizado != (vl_proficiencia_lp >= 743)::INT THEN 'bad_outcome'
            WHEN NOT EXISTS (FROM alunos a WHERE a.sg_uf = e.sg_uf AND a.co_municipio = e.co_municipio) THEN 'unknown_place'
            ELSE 'ok' END AS verdict
FROM eventos e
