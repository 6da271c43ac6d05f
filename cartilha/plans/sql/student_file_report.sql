WITH bad AS (SELECT DISTINCT id_arquivo, nu_linha, is_bad FROM $student_file_cells WHERE is_bad),
kinds AS (
    SELECT id_arquivo, header,
           CASE WHEN is_header THEN 'header' WHEN texto = '' THEN 'empty'
                WHEN len(fields) > len(header) THEN 'overlong' WHEN is_bad THEN 'bad'
                WHEN len(fields) < len(header) THEN 'short' ELSE 'complete' END AS kind
    FROM $student_file_lines LEFT JOIN bad USING (id_arquivo, nu_linha)
)
SELECT id_arquivo,
       count(*) FILTER (kind = 'empty') AS empty_lines, count(*) FILTER (kind = 'overlong') AS overlong_lines,
       count(*) FILTER (kind = 'bad') AS bad_number_lines, count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'complete') AS complete_lines,
       [name FOR name IN ['co_municipio', 'id_aluno', 'in_alfabetizado', 'in_presenca_lp', 'nu_ano_avaliacao',
                          'sg_uf', 'tp_dependencia', 'tp_serie', 'vl_proficiencia_lp']
        IF NOT list_contains(header, name)] AS missing_columns
FROM kinds
GROUP BY id_arquivo, header
