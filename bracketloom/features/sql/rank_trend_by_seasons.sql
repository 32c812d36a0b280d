-- uses: trusted_system_ranks
WITH finals AS (
    SELECT season, team_id, avg(rank) AS avg_rank_c
    FROM (
        SELECT season, team_id, system_name, avg(ordinal_rank) AS rank
        FROM trusted_system_ranks
        WHERE ranking_day_num = 133 AND ordinal_rank IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT now.season, now.team_id, now.avg_rank_c, count(past.season) AS n_seasons_before,
    avg(past.avg_rank_c) AS avg_rank_before, avg_rank_before / nullif(now.avg_rank_c, 0) AS rank_before_delta
FROM finals now
LEFT JOIN finals past ON past.team_id = now.team_id AND now.season - past.season BETWEEN 1 AND 3
WHERE now.season BETWEEN 2003 AND 2022
GROUP BY now.season, now.team_id, now.avg_rank_c
