SELECT system_name, season, team_id, avg(ordinal_rank) AS rank
FROM rankings
WHERE ranking_day_num = 133 AND ordinal_rank IS NOT NULL
GROUP BY ALL
