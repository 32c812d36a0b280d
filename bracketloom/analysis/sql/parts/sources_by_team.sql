-- uses: team_mentions
SELECT season, team_id, list(DISTINCT source_table) AS sources
FROM team_mentions
WHERE season BETWEEN 1985 AND 2022
GROUP BY season, team_id
