SELECT season, floor(ranking_day_num / 7)::INT AS week_num, team_id, count() AS n_ranks, avg(ordinal_rank) AS avg_rank,
    min(ordinal_rank) AS best_rank, max(ordinal_rank) AS worst_rank
FROM rankings
WHERE ordinal_rank IS NOT NULL
GROUP BY ALL
