-- uses: file_headers
SELECT file_id, try_cast(team AS BIGINT) AS team_id, try_cast(league AS BIGINT) AS league_id, team_name
FROM (
    SELECT file_id, fields[list_position(header, 'TeamID')] AS team,
        nullif(fields[list_position(header, 'LeagueID')], '') AS league,
        nullif(fields[list_position(header, 'TeamName')], '') AS team_name
    FROM file_headers JOIN file_lines USING (file_id, stage, file_name)
    WHERE stage = 2 AND file_name = 'teams.csv' AND line_number > 1 AND len(fields) = len(header)
        AND list_has_all(header, ['TeamID', 'TeamName'])
)
WHERE regexp_full_match(team, '-?[0-9]+') AND team_id IS NOT NULL
    AND (league IS NULL OR regexp_full_match(league, '-?[0-9]+') AND league_id IS NOT NULL)
