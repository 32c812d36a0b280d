-- uses: known_team_results, conference_champions, major_conference_flags, coach_features
SELECT season, team_id, played, row_id AS spell_id, coalesce(COLUMNS(* EXCLUDE (season, team_id, played, row_id)), 0)
FROM (
    SELECT *
    FROM known_teams
    LEFT JOIN (SELECT season, team_id, 1::DOUBLE AS conf_champ FROM conference_champions) USING (season, team_id)
    LEFT JOIN (SELECT season, team_id, major_conf FROM major_conference_flags) USING (season, team_id)
    LEFT JOIN season_rates USING (season, team_id)
    LEFT JOIN known_team_results USING (season, team_id)
    LEFT JOIN coach_features USING (season, team_id)
)
