-- uses: file_cells, source_column_types
WITH named AS (
    SELECT source_column_types.*, file_name FROM source_column_types JOIN source_files USING (file_id)
),
usual AS (
    SELECT file_name, column_name, inferred_type AS usual_type
    FROM named
    WHERE inferred_type <> 'void'
    GROUP BY file_name, column_name, inferred_type
    QUALIFY row_number() OVER (
        PARTITION BY file_name, column_name
        ORDER BY count() DESC, list_position(['boolean', 'bigint', 'double', 'string'], inferred_type)
    ) = 1
)
SELECT file_id, file_name, position, column_name, inferred_type, usual_type, n_rows,
    count() AS n_misfits, min(value) AS example
FROM named JOIN usual USING (file_name, column_name) JOIN file_cells USING (file_id, file_name, position, column_name)
WHERE usual_type NOT IN fits
GROUP BY ALL
