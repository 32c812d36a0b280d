-- uses: final_lists
WITH candidates AS (
    SELECT unnest(['POM', 'RPI', 'AP', 'NET', 'KPK', 'MAS', 'SAG', 'LRMC', 'USA', 'MOR']) AS system_name
)
SELECT *, n_present / nullif(n_team_seasons, 0) AS present_share
FROM (
    SELECT system_name,
        (SELECT count(DISTINCT (season, team_id)) FROM final_lists JOIN candidates USING (system_name))
            AS n_team_seasons,
        count(team_id) AS n_present
    FROM candidates LEFT JOIN final_lists USING (system_name)
    GROUP BY system_name
)
