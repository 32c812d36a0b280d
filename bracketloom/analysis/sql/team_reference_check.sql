-- uses: team_mentions
SELECT source_table, season, m.team_id,
    CASE
        WHEN t.team_id IS NULL THEN 'unknown_team'
        WHEN season < first_season OR season > last_season THEN 'outside_seasons'
    END AS problem,
    count() AS n_mentions
FROM team_mentions m LEFT JOIN teams t ON t.team_id = m.team_id
WHERE problem IS NOT NULL
GROUP BY ALL
