SELECT id_municipio, rede, boost, rate_2024, round_even((rate_2024 - rate_2023) * 100, 0) / 100 + 0.0 AS pace,
       meta_alfabetizacao_2030 AS target_2030,
       round_even((target_2030 - rate_2024) / 6 * 100, 0) / 100 + 0.0 AS required_growth,
       round_even(least(100, greatest(0, rate_2024 + 6 * (pace + boost))) * 100, 0) / 100 AS projected_2030,
       projected_2030 < target_2030 AS needs_intervention
FROM (SELECT *, unnest([0, 1, 2, 5]) AS boost FROM $unit_counts WHERE n1 > 0 AND n2 > 0)
JOIN $targets_in_force USING (id_municipio, rede)
WHERE meta_alfabetizacao_2030 IS NOT NULL
