-- uses: known_team_ranks
SELECT * EXCLUDE (played), ln(season + 0.001::DOUBLE - 2003) AS year_trend FROM known_team_ranks WHERE played
