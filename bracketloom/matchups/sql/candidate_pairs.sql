SELECT league_id, season, format('{}_{}_{}', season, h.team_id, a.team_id) AS match_id,
    h.team_id AS h_team_id, a.team_id AS a_team_id
FROM bracket_entries h JOIN bracket_entries a USING (league_id, season)
WHERE season = 2022 AND h.team_id < a.team_id
