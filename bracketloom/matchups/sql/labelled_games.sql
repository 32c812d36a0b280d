SELECT *, least(w_team_id, l_team_id) AS h_team_id, greatest(w_team_id, l_team_id) AS a_team_id,
    (h_team_id = w_team_id)::DOUBLE AS y, format('{}_{}_{}', season, h_team_id, a_team_id) AS match_id
FROM tourney_games
WHERE w_team_id <> l_team_id
