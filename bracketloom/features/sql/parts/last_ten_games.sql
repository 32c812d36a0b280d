SELECT season, team_id, day_num, team_id = w_team_id AS won
FROM (SELECT *, unnest(list_distinct([w_team_id, l_team_id])) AS team_id FROM regular_games)
QUALIFY row_number() OVER (PARTITION BY season, team_id ORDER BY day_num DESC, row_id DESC) <= 10
