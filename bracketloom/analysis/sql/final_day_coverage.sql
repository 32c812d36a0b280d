SELECT system_name, season, max(ranking_day_num) AS last_day,
    count(DISTINCT team_id) FILTER (ordinal_rank IS NOT NULL) AS n_teams,
    count(DISTINCT team_id) FILTER (ordinal_rank IS NOT NULL AND ranking_day_num = 133) AS n_final_teams,
    n_final_teams / nullif(n_teams, 0) AS final_share
FROM rankings
GROUP BY system_name, season
