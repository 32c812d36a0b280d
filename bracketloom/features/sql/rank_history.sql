-- uses: trusted_system_ranks
SELECT season, team_id,
    avg(ordinal_rank) FILTER (from_last = 4) AS avg_rank_l31,
    avg(ordinal_rank) FILTER (from_last = 8) AS avg_rank_l61,
    avg(ordinal_rank) FILTER (from_last = 12) AS avg_rank_l91
FROM trusted_system_ranks
WHERE season BETWEEN 2003 AND 2022
GROUP BY season, team_id
HAVING coalesce(avg_rank_l31, avg_rank_l61, avg_rank_l91) IS NOT NULL
