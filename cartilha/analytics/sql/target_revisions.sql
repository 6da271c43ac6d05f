WITH versions AS (
    SELECT id_municipio, rede, right(name, 4)::INT AS target_year,
           max(target) FILTER (ano = 2023) AS old_target, max(target) FILTER (ano = 2024) AS new_target
    FROM $silver_municipal_targets UNPIVOT (target FOR name IN (COLUMNS('^meta_')))
    WHERE id_municipio IS NOT NULL AND rede IS NOT NULL
    GROUP BY ALL
)
SELECT versions.*,
       CASE WHEN old_target IS NULL THEN 'new' WHEN new_target IS NULL THEN 'withdrawn' ELSE 'changed' END AS status,
       round_even((new_target - old_target) * 100, 0) / 100 + 0.0 AS change,
       CASE WHEN target_year = 2024 THEN (rate_2024 >= old_target) != (rate_2024 >= new_target) END
           AS changes_verdict
FROM versions LEFT JOIN $unit_counts USING (id_municipio, rede)
WHERE old_target IS DISTINCT FROM new_target
