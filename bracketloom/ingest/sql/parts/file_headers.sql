-- uses: file_lines
SELECT file_id, folder, stage, file_name, coalesce(fields, []) AS header,
    CASE WHEN not_utf8 THEN 'not_utf8' WHEN line IS NULL THEN 'empty' END AS fault
FROM file_lines
WHERE line_number = 1
