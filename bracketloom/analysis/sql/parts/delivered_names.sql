-- The names and ids in the delivered spelling and register files, read as Windows-1252 where they aren't UTF-8.
WITH source_files AS (
    SELECT * REPLACE (
        encode(coalesce(try(decode(content)), array_to_string([
            if(byte BETWEEN 128 AND 159, '€�‚ƒ„…†‡ˆ‰Š‹Œ�Ž��‘’“”•–—˜™š›œ�žŸ'[byte - 127], chr(byte))
            FOR byte IN [('0x' || digits)::INT FOR digits IN regexp_extract_all(hex(content), '..')]
        ], ''))) AS content
    )
    FROM main.source_files
    WHERE file_name IN ('teams.csv', 'team_spellings.csv')
),
lines AS (
    -- repeats: file_lines
)
SELECT file_name, written, nullif(lower(trim(written, ' ')), '') AS text, try_cast(id AS BIGINT) AS team_id
FROM (
    SELECT file_name, fields[list_position(header, 'TeamID')] AS id,
        fields[list_position(header, if(file_name = 'teams.csv', 'TeamName', 'TeamNameSpelling'))] AS written
    FROM lines JOIN (SELECT file_id, fields AS header FROM lines WHERE line_number = 1) USING (file_id)
    WHERE line_number > 1 AND len(fields) = len(header)
)
WHERE regexp_full_match(id, '-?[0-9]+') AND team_id IS NOT NULL AND text IS NOT NULL
