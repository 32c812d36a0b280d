-- uses: numbered_ranks
SELECT season, team_id,
    avg(ordinal_rank) FILTER (from_last = 4) AS avg_rank_l31,
    avg(ordinal_rank) FILTER (from_last = 8) AS avg_rank_l61,
    avg(ordinal_rank) FILTER (from_last = 12) AS avg_rank_l91,
    avg(ordinal_rank) FILTER (from_first = 1) AS avg_rank_pre
FROM numbered_ranks
GROUP BY season, team_id
