-- uses: known_team_results, team_spine
SELECT * FROM known_team_results SEMI JOIN team_spine USING (season, team_id)
