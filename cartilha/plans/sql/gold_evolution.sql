WITH rates AS (
    SELECT id_municipio, rede,
           max(rate) FILTER (ano = 2023) AS taxa_2023, max(rate) FILTER (ano = 2024) AS taxa_2024
    FROM $municipal_rates
    GROUP BY ALL
)
SELECT rates.*, meta_alfabetizacao_2024 AS meta_mun_alf_2024,
       round_even((taxa_2024 - taxa_2023) * 100, 0) / 100 + 0.0 AS variacao,
       coalesce(taxa_2023 >= meta_mun_alf_2024, false)::BIGINT AS atingiu_meta_2023,
       coalesce(taxa_2024 >= meta_mun_alf_2024, false)::BIGINT AS atingiu_meta_2024,
       coalesce(variacao > 0, false)::BIGINT AS melhorou
FROM rates
LEFT JOIN (SELECT * FROM $silver_municipal_targets WHERE ano = 2024) USING (id_municipio, rede)
