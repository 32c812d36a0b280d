-- uses: trusted_system_ranks
SELECT season, team_id, avg(ordinal_rank) AS avg_rank_pre, count(ordinal_rank) AS n_ranks
FROM trusted_system_ranks
WHERE season BETWEEN 2003 AND 2022 AND from_first = 1
GROUP BY season, team_id
HAVING n_ranks > 0
