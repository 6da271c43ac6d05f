-- Every line of the delivered files, split into unquoted fields, with the header of its file.
WITH marked AS (
    SELECT *, nu_linha = min(nu_linha) OVER (PARTITION BY id_arquivo) AS is_header FROM alunos_csv
),
split AS (
    SELECT *, [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(if(is_header, lower(replace(texto, chr(65279), '')), texto) || ',',
                                               '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM marked
)
SELECT line.*, head.fields AS header
FROM split line JOIN split head ON line.id_arquivo = head.id_arquivo AND head.is_header
