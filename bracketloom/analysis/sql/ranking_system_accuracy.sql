WITH last_word AS (
    SELECT system_name, season, team_id, avg(ordinal_rank) AS rank
    FROM rankings
    WHERE ordinal_rank IS NOT NULL AND ranking_day_num <= 133
    GROUP BY system_name, season, team_id, ranking_day_num
    QUALIFY ranking_day_num = max(ranking_day_num) OVER (PARTITION BY system_name, season, team_id)
)
SELECT w.system_name, count() AS n_games, count() FILTER (w.rank < l.rank) AS n_correct,
    count() FILTER (w.rank = l.rank) AS n_tied, (n_correct + n_tied / 2) / n_games AS accuracy
FROM tourney_games g
JOIN last_word w ON w.season = g.season AND w.team_id = w_team_id
JOIN last_word l ON l.season = g.season AND l.team_id = l_team_id AND l.system_name = w.system_name
WHERE w_team_id <> l_team_id
GROUP BY w.system_name
