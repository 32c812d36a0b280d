-- uses: known_team_stats
SELECT * EXCLUDE (played, spell_id), ln(season + 0.001::DOUBLE - 1985) AS year_trend FROM known_team_stats WHERE played
