-- uses: numbered_ranks
SELECT system_name, season, ranking_day_num, from_first, from_last, count() AS n_rows,
    count(DISTINCT team_id) AS n_teams
FROM numbered_ranks
GROUP BY ALL
