-- uses: opponent_features
SELECT season, team_id, team_name, f.pythag_wins, games, points, opp_points
FROM opponent_features f
LEFT JOIN points_allowed USING (season, team_id)
LEFT JOIN teams USING (team_id)
WHERE f.pythag_wins > 0.97
