-- uses: labelled_games, combined_cells
SELECT row_id, g.season, match_id, h_team_id, a_team_id, y, h.feature, h.value AS h_value, a.value AS a_value,
    h_value - a_value AS diff, if(a_value = 0, h_value, h_value / a_value) AS ratio,
    (0.4 * h.scored + 0.6 * a.allowed) - (0.4 * a.scored + 0.6 * h.allowed) AS exp_points
FROM labelled_games g
JOIN combined_cells h ON h.season = g.season AND h.team_id = h_team_id
JOIN combined_cells a ON a.season = g.season AND a.team_id = a_team_id AND a.feature = h.feature
