SELECT season, team_id, coalesce(won, 0) AS wins, coalesce(lost, 0) AS losses, wins + losses AS total_games
FROM (SELECT season, w_team_id AS team_id, count(DISTINCT day_num) AS won FROM tourney_games GROUP BY ALL)
FULL JOIN (SELECT season, l_team_id AS team_id, count(DISTINCT day_num) AS lost FROM tourney_games GROUP BY ALL)
    USING (season, team_id)
