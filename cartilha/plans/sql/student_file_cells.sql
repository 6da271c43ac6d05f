-- One row per header column of every data line that is neither empty nor overlong.
SELECT id_arquivo, nu_linha, column_no::INT AS column_no, header[column_no] AS column_name,
       CASE WHEN fields[column_no] NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null') THEN fields[column_no] END AS cell,
       regexp_full_match(cell, '[+-]?\d+') AS is_integer,
       regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
       CASE WHEN column_name IN ('sg_uf', 'co_caderno', 'tx_observacao') THEN false
            WHEN column_name IN ('vl_proficiencia_lp', 'in_alfabetizado') THEN NOT is_number
            ELSE NOT is_integer END AS is_bad
FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM $student_file_lines
      WHERE NOT is_header AND texto != '' AND len(fields) <= len(header))
