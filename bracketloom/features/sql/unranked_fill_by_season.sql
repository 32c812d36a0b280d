-- uses: current_rank_pivot
SELECT season, count() AS n_teams, max(avg_rank_c) AS season_fill, max(max(avg_rank_c)) OVER () AS overall_fill
FROM current_rank_pivot
GROUP BY season
