-- uses: labelled_games, candidate_pairs
SELECT season, match_id, h_team_id, a_team_id, y FROM labelled_games
UNION ALL
SELECT season, match_id, h_team_id, a_team_id, -1 FROM candidate_pairs
