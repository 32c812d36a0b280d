-- uses: trusted_system_ranks
SELECT season, team_id, days_back, avg(ordinal_rank) AS avg_rank, count(DISTINCT system_name) AS n_systems
FROM (
    SELECT *
    FROM (SELECT *, unnest([31, 61, 91]) AS days_back FROM trusted_system_ranks)
    WHERE season BETWEEN 2003 AND 2022 AND ranking_day_num <= 133 - days_back
    QUALIFY ranking_day_num = max(ranking_day_num) OVER (PARTITION BY system_name, season, days_back)
)
WHERE ordinal_rank IS NOT NULL
GROUP BY ALL
