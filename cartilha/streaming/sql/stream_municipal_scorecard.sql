WITH rates AS (
    SELECT nu_ano_avaliacao AS ano, co_municipio AS id_municipio, count(*) AS students,
           round_even(avg(in_alfabetizado::DOUBLE) * 100 * 100, 0) / 100 AS rate
    FROM $stream_latest_result
    WHERE nu_ano_avaliacao IN (2025, 2026) AND co_municipio IS NOT NULL AND in_alfabetizado IS NOT NULL
    GROUP BY ALL
)
SELECT rates.*, if(ano = 2025, meta_alfabetizacao_2025, meta_alfabetizacao_2026) AS target,
       round_even((rate - target) * 100, 0) / 100 + 0.0 AS gap, (rate < 50)::BIGINT AS flag_risco
FROM rates LEFT JOIN (SELECT * FROM $targets_in_force WHERE rede = 'Municipal') USING (id_municipio)
