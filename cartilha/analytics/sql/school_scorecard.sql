WITH pupils AS $public_students,
schools AS (
    SELECT ano, id_municipio, id_escola, count(*) AS students,
           round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS rate
    FROM pupils WHERE id_escola IS NOT NULL GROUP BY ALL
),
municipalities AS (
    SELECT ano, id_municipio, round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS municipal_rate
    FROM pupils GROUP BY ALL
)
SELECT *, round_even((rate - municipal_rate) * 100, 0) / 100 + 0.0 AS gap, (rate < 50)::BIGINT AS flag_risco,
       rank() OVER (PARTITION BY ano, id_municipio ORDER BY rate DESC) AS school_rank
FROM schools JOIN municipalities USING (ano, id_municipio)
