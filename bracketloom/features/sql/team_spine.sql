SELECT season, team_id, ln(season + 0.001::DOUBLE - 1985) AS year_trend
FROM (SELECT season, w_team_id AS team_id FROM tourney_games UNION SELECT season, l_team_id FROM tourney_games)
WHERE season BETWEEN 1985 AND 2022
