-- uses: sources_by_team, trusted_system_ranks
SELECT season, count() AS n_teams,
    count() FILTER (NOT 'conf_games' IN sources) AS no_conference,
    count() FILTER (NOT 'box_scores' IN sources) AS no_box_scores,
    count() FILTER (NOT 'regular_games' IN sources) AS no_results,
    count() FILTER (NOT 'team_coaches' IN sources) AS no_coach,
    count() FILTER (NOT 'bracket_entries' IN sources) AS no_entry,
    count() FILTER (ranked IS NULL) AS no_final_rank
FROM sources_by_team
LEFT JOIN (
    SELECT DISTINCT season, team_id, true AS ranked
    FROM trusted_system_ranks
    WHERE ranking_day_num = 133 AND ordinal_rank IS NOT NULL
) USING (season, team_id)
WHERE 'tourney_games' IN sources
GROUP BY season
