SELECT system_name, min(ranking_day_num) AS min_day, max(ranking_day_num) AS max_day,
    min(ordinal_rank) AS min_rank, max(ordinal_rank) AS max_rank,
    count(DISTINCT season) AS n_seasons, min(season) AS min_season, max(season) AS max_season
FROM rankings
GROUP BY system_name
