WITH deliveries AS (
    SELECT 'first' AS delivery, * FROM municipio UNION ALL BY NAME SELECT 'second' AS delivery, * FROM municipio_reenvio
)
SELECT load_no, ano AS year, count(d.ano) AS row_count,
       count(DISTINCT id_municipio) AS municipalities, avg(if(isnan(taxa_alfabetizacao), NULL, taxa_alfabetizacao)) AS mean_rate
FROM (VALUES (1, 2023, 'first'), (1, 2024, 'first'), (2, 2023, 'first'), (2, 2024, 'second'),
             (3, 2023, 'second'), (3, 2024, 'second')) held(load_no, ano, delivery)
LEFT JOIN deliveries d USING (ano, delivery)
GROUP BY ALL
