-- Each file's non-empty lines, numbered from 1. A file without any has one row with a null line.
SELECT *,
    [
        if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1)
    ] AS fields
FROM (
    SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT file_id, folder, stage, file_name, content IS NOT NULL AND text IS NULL AS not_utf8,
            coalesce(nullif([line FOR line IN regexp_split_to_array(text, '\r?\n') IF line <> ''], []), [NULL]) AS lines
        FROM (SELECT *, regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text FROM source_files)
    )
)
