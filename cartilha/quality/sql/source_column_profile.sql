SELECT table_name, year, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       min(CASE WHEN NOT is_text THEN cell::DOUBLE END) AS min_value,
       max(CASE WHEN NOT is_text THEN cell::DOUBLE END) AS max_value
FROM $source_cells
GROUP BY table_name, year, column_name
