WITH heads AS (
    SELECT id_arquivo, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM $student_file_lines WHERE is_header
)
SELECT id_arquivo, column_no, column_name, count(nu_linha) - count(cell) AS missing_values,
       CASE WHEN count(nu_linha) = 0 THEN 'string'
            WHEN count(try_cast(cell AS BIGINT)) FILTER (is_integer) = count(*) THEN 'bigint'
            WHEN count(*) FILTER (is_number) = count(cell) THEN 'double' ELSE 'string' END AS inferred_type
FROM heads LEFT JOIN $student_file_cells USING (id_arquivo, column_no, column_name)
GROUP BY id_arquivo, column_no, column_name
