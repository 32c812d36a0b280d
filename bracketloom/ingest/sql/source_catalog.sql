-- uses: file_headers
SELECT file_id, folder, stage, file_name[:greatest(length(file_name) - 4, 0)] AS stem, coalesce(fault, 'ok') AS status,
    if(fault IS NULL, len(header), NULL)::INT AS n_columns, if(fault IS NULL, n_lines - 1, NULL) AS n_rows
FROM file_headers JOIN (SELECT file_id, count() AS n_lines FROM file_lines GROUP BY file_id) USING (file_id)
