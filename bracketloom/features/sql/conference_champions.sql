SELECT season, league_id, conf_abbrev, w_team_id AS team_id, day_num
FROM conf_games
WHERE conf_abbrev IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, league_id, conf_abbrev ORDER BY day_num DESC, row_id) = 1
