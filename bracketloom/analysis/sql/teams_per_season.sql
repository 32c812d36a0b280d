-- uses: sources_by_team
SELECT season, count() FILTER (played) AS n_teams, count() FILTER (entered) AS n_entrants,
    count() FILTER (NOT entered) AS n_without_entry, count() FILTER (NOT played) AS n_without_result
FROM (SELECT season, 'tourney_games' IN sources AS played, 'bracket_entries' IN sources AS entered FROM sources_by_team)
WHERE played OR entered
GROUP BY season
