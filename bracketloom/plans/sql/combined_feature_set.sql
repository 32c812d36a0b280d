-- uses: known_team_stats, known_team_ranks
SELECT *, ln(season + 0.001::DOUBLE - 2003) AS year_trend
FROM (
    SELECT * EXCLUDE (played, spell_id) FROM known_team_stats
    QUALIFY row_number() OVER (PARTITION BY season, team_id ORDER BY conf_champ DESC, major_conf DESC, spell_id) = 1
)
JOIN (
    SELECT * EXCLUDE (played) FROM known_team_ranks
    QUALIFY row_number() OVER (PARTITION BY season, team_id ORDER BY tourn_seed) = 1
) USING (season, team_id)
