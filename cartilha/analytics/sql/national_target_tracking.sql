WITH rates AS (
    SELECT ano, count(*) AS students, round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS rate
    FROM $public_students GROUP BY ano
),
targets AS (
    SELECT ano, max(meta_alfabetizacao_2024) AS target_2024, max(meta_alfabetizacao_2030) AS target_2030
    FROM $silver_targets WHERE table_name = 'meta_brasil' AND rede = 'Pública' GROUP BY ano
)
SELECT *, round_even((rate - target_2024) * 100, 0) / 100 + 0.0 AS gap_2024,
       round_even((target_2030 - rate) / (2030 - ano) * 100, 0) / 100 + 0.0 AS required_growth
FROM rates LEFT JOIN targets USING (ano)
