-- uses: game_files
SELECT *,
    CASE
        WHEN NOT whole THEN 'field_count'
        WHEN '' IN (season, day_num, w_team_id, l_team_id) THEN 'missing_key'
        WHEN list_bool_or([
            text <> '' AND (NOT regexp_full_match(text, '-?[0-9]+') OR try_cast(text AS INT) IS NULL)
            FOR text IN [season, day_num, w_score, l_score, num_ot]
        ] || [
            NOT regexp_full_match(text, '-?[0-9]+') OR try_cast(text AS BIGINT) IS NULL
            FOR text IN [w_team_id, l_team_id]
        ]) THEN 'bad_number'
    END AS reason
FROM (
    SELECT file_id, game_files.stage, line, len(fields) = len(header) AS whole,
        fields[list_position(header, 'Season')] AS season, fields[list_position(header, 'DayNum')] AS day_num,
        fields[list_position(header, 'WTeamID')] AS w_team_id, fields[list_position(header, 'WScore')] AS w_score,
        fields[list_position(header, 'LTeamID')] AS l_team_id, fields[list_position(header, 'LScore')] AS l_score,
        fields[list_position(header, 'NumOT')] AS num_ot
    FROM game_files JOIN file_lines USING (file_id)
    WHERE status = 'loaded' AND line_number > 1
)
