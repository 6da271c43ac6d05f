WITH raw AS (
    SELECT nu_ano_avaliacao AS ano, co_municipio AS id_municipio, count(*) AS raw_rows,
           count(*) FILTER (tp_dependencia = 4) AS private,
           count(*) FILTER (tp_dependencia IS DISTINCT FROM 4 AND in_presenca_lp IS DISTINCT FROM 1) AS absent,
           count(*) FILTER (tp_dependencia IS DISTINCT FROM 4 AND in_presenca_lp = 1 AND in_alfabetizado IS NULL)
               AS without_outcome
    FROM $bronze_students
    GROUP BY ALL
),
silver AS (SELECT ano, id_municipio, count(*) AS students FROM $silver_students GROUP BY ALL)
SELECT raw.*, raw_rows - private - absent - without_outcome - coalesce(students, 0) AS repeats,
       coalesce(students, 0) AS kept
FROM raw LEFT JOIN silver ON raw.ano = silver.ano AND raw.id_municipio IS NOT DISTINCT FROM silver.id_municipio
