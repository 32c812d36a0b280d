SELECT team_id, league_id, team_name, first_season, last_season
FROM teams
WHERE team_id IN (1246, 1211) OR team_id IN (SELECT team_id FROM bracket_entries WHERE season = 2022)
