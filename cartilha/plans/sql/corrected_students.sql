WITH stored AS $bronze_students,
winners AS (
    SELECT * EXCLUDE (id_reenvio, ts_reenvio) FROM $raw_corrections
    WHERE id_aluno IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_aluno, nu_ano_avaliacao ORDER BY ts_reenvio DESC, id_reenvio DESC) = 1
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN winners USING (id_aluno, nu_ano_avaliacao)
UNION ALL BY NAME SELECT *, 'updated' AS action FROM winners SEMI JOIN stored USING (id_aluno, nu_ano_avaliacao)
UNION ALL BY NAME SELECT *, 'inserted' AS action FROM winners ANTI JOIN stored USING (id_aluno, nu_ano_avaliacao)
