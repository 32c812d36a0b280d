-- uses: file_headers
SELECT file_id, try_cast(texts[1] AS INT) AS season, bracket_code, try_cast(texts[2] AS BIGINT) AS team_id,
    try_cast(texts[3] AS BIGINT) AS league_id
FROM (
    SELECT file_id, nullif(fields[list_position(header, 'BracketCode')], '') AS bracket_code,
        [fields[list_position(header, name)] FOR name IN ['Season', 'TeamID', 'LeagueID']] AS texts
    FROM file_headers JOIN file_lines USING (file_id, stage, file_name)
    WHERE stage = 2 AND file_name = 'bracket_entries.csv' AND line_number > 1 AND len(fields) = len(header)
        AND list_has_all(header, ['Season', 'BracketCode', 'TeamID', 'LeagueID'])
)
WHERE list_bool_and([regexp_full_match(text, '-?[0-9]+') FOR text IN texts])
    AND season IS NOT NULL AND team_id IS NOT NULL AND league_id IS NOT NULL
