WITH steps AS (
    SELECT id_municipio, rede, right(name, 4)::INT AS target_year, target,
           round_even(least(100, greatest(0, rate_2024 + (target_year - 2024) * (rate_2024 - rate_2023))) * 100, 0) / 100
               AS projected,
           round_even((projected - target) * 100, 0) / 100 + 0.0 AS gap
    FROM $unit_counts
    JOIN (SELECT * FROM $targets_in_force UNPIVOT (target FOR name IN (COLUMNS('^meta_')))) USING (id_municipio, rede)
    WHERE n1 > 0 AND n2 > 0
)
SELECT *, min(target_year) FILTER (gap < 0) OVER (PARTITION BY id_municipio, rede) AS first_miss FROM steps
