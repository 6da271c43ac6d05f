WITH expected AS (
    SELECT unnest([2025, 2026]) AS ano, id_municipio, id_escola, count(*) AS students FROM $public_students s
    WHERE s.ano = 2024 AND id_municipio IS NOT NULL AND id_escola IS NOT NULL
    GROUP BY id_municipio, id_escola
),
sent AS (
    SELECT nu_ano_avaliacao AS ano, co_municipio AS id_municipio, id_escola, count(*) AS reported
    FROM $stream_latest_result WHERE in_alfabetizado IS NOT NULL
    GROUP BY ALL
)
SELECT ano, id_municipio, count(*) AS expected_schools, count(reported) AS reporting_schools,
       sum(students)::BIGINT AS expected_students, coalesce(sum(reported), 0)::BIGINT AS reported_students,
       100 * reported_students / expected_students AS coverage
FROM expected LEFT JOIN sent USING (ano, id_municipio, id_escola)
GROUP BY ano, id_municipio
