SELECT *,
    dense_rank() OVER (PARTITION BY system_name, season ORDER BY ranking_day_num)::INT AS from_first,
    dense_rank() OVER (PARTITION BY system_name, season ORDER BY ranking_day_num DESC)::INT AS from_last
FROM rankings
