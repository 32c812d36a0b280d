SELECT system_name, min(ranking_day_num) FILTER (early) AS min_day, max(ranking_day_num) FILTER (early) AS max_day,
    min(ordinal_rank) FILTER (early) AS min_rank, max(ordinal_rank) FILTER (early) AS max_rank,
    count(DISTINCT season) FILTER (early) AS n_seasons,
    min(season) FILTER (early) AS min_season, max(season) FILTER (early) AS max_season,
    count() FILTER (NOT early) AS n_later_rows, count(DISTINCT season) - n_seasons AS n_new_seasons
FROM (SELECT *, received_at < TIMESTAMP '2021-07-01' AS early FROM rankings)
WHERE system_name IN ('POM', 'BPI', 'RPI', 'AP', 'NET', 'KPK', 'MAS', 'SAG', 'LRMC', 'USA', 'MOR')
GROUP BY system_name
