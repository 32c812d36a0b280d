-- uses: file_cells
SELECT file_id, position, column_name,
    CASE
        WHEN bool_and('void' IN fits) THEN 'void'
        WHEN bool_and('boolean' IN fits) THEN 'boolean'
        WHEN bool_and('bigint' IN fits) THEN 'bigint'
        WHEN bool_and('double' IN fits) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(line) AS n_rows, count(line) - count(value) AS n_nulls
FROM file_cells
GROUP BY file_id, position, column_name
