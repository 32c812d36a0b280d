-- uses: game_lines
SELECT stage, file_id, try_cast(season AS INT) AS season, try_cast(day_num AS INT) AS day_num,
    try_cast(w_team_id AS BIGINT) AS w_team_id, try_cast(w_score AS INT) AS w_score,
    try_cast(l_team_id AS BIGINT) AS l_team_id, try_cast(l_score AS INT) AS l_score, try_cast(num_ot AS INT) AS num_ot
FROM game_lines
WHERE reason IS NULL
