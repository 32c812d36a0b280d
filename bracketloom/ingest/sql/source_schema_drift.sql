-- uses: source_column_types
WITH newest AS (
    SELECT folder, file_name, stage, max(file_id) AS file_id
    FROM source_files SEMI JOIN source_column_types USING (file_id)
    GROUP BY ALL
),
successions AS (
    SELECT folder, file_name, later.stage, later.file_id, arg_max(earlier.file_id, earlier.stage) AS old_file_id
    FROM newest AS later JOIN newest AS earlier USING (folder, file_name)
    WHERE earlier.stage < later.stage
    GROUP BY ALL
),
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY file_id, column_name ORDER BY position))::INT AS namesake
    FROM source_column_types
),
old_columns AS (
    SELECT successions.*, column_name, namesake, position AS old_position, inferred_type AS old_type
    FROM successions JOIN numbered ON numbered.file_id = old_file_id
),
new_columns AS (FROM successions JOIN numbered USING (file_id))
SELECT folder, file_name, stage, file_id, old_file_id, column_name, namesake,
    CASE
        WHEN old_type IS NULL THEN 'added'
        WHEN inferred_type IS NULL THEN 'dropped'
        WHEN old_type = inferred_type THEN 'moved'
        WHEN inferred_type = 'void' THEN 'emptied'
        WHEN old_type = 'void' THEN 'filled'
        ELSE 'retyped'
    END AS change,
    old_position, position, old_type, inferred_type,
    CASE WHEN change NOT IN ('added', 'dropped') THEN
        inferred_type IN ('void', old_type) OR old_type = 'string' OR (inferred_type = 'bigint' AND old_type = 'double')
    END AS fits_old_type
FROM old_columns FULL JOIN new_columns USING (folder, file_name, stage, file_id, old_file_id, column_name, namesake)
WHERE old_position IS DISTINCT FROM position OR old_type IS DISTINCT FROM inferred_type
