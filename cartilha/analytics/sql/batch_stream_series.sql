WITH yearly AS (
    SELECT id_municipio, ano, count(*) AS students,
           round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS rate
    FROM (SELECT id_municipio, ano, in_alfabetizado FROM $public_students
          UNION ALL
          SELECT co_municipio, nu_ano_avaliacao, in_alfabetizado FROM $stream_latest_result
          WHERE nu_ano_avaliacao IN (2025, 2026) AND in_alfabetizado IS NOT NULL)
    WHERE id_municipio IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(ano) OVER series AS previous_year,
       round_even((rate - lag(rate) OVER series) * 100, 0) / 100 + 0.0 AS rate_change
FROM yearly
WINDOW series AS (PARTITION BY id_municipio ORDER BY ano)
