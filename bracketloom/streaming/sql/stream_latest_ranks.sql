-- uses: trusted_system_ranks
SELECT season, team_id, count() AS n_systems, avg(rank) AS avg_rank, max(ranking_day_num) AS last_day_num
FROM (
    SELECT season, team_id, ranking_day_num, avg(ordinal_rank) AS rank
    FROM trusted_system_ranks
    WHERE ordinal_rank IS NOT NULL
    GROUP BY season, team_id, system_name, ranking_day_num
    QUALIFY ranking_day_num = max(ranking_day_num) OVER (PARTITION BY season, team_id, system_name)
)
GROUP BY season, team_id
