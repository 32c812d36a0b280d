-- Every team-season that any feature set covers; played is false for entrants without a result.
SELECT season, team_id, bool_or(played) AS played
FROM (
    SELECT season, unnest([w_team_id, l_team_id]) AS team_id, true AS played FROM tourney_games
    UNION ALL
    SELECT season, team_id, false FROM bracket_entries
)
WHERE season BETWEEN 1985 AND 2022
GROUP BY season, team_id
