SELECT row_id, 1 AS win, season, day_num, w_team_id AS team_id, l_team_id AS opp_team_id,
    w_score AS points, l_score AS opp_points
FROM regular_games
UNION ALL
SELECT row_id, 0, season, day_num, l_team_id, w_team_id, l_score, w_score
FROM regular_games
