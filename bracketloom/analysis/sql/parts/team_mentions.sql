SELECT 'regular_games' AS source_table, season, unnest([w_team_id, l_team_id]) AS team_id FROM regular_games
UNION ALL SELECT 'box_scores', season, unnest([w_team_id, l_team_id]) FROM box_scores
UNION ALL SELECT 'tourney_games', season, unnest([w_team_id, l_team_id]) FROM tourney_games
UNION ALL SELECT 'conf_games', season, unnest([w_team_id, l_team_id]) FROM conf_games
UNION ALL SELECT 'team_coaches', season, team_id FROM team_coaches
UNION ALL SELECT 'bracket_entries', season, team_id FROM bracket_entries
UNION ALL SELECT 'rankings', season, team_id FROM rankings
