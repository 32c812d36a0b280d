-- uses: final_lists
SELECT a.system_name AS system_a, b.system_name AS system_b, count() AS n_shared,
    avg(abs(a.rank - b.rank)) AS mean_abs_diff,
    CASE WHEN min(a.rank) < max(a.rank) AND min(b.rank) < max(b.rank) THEN corr(a.rank, b.rank) END AS correlation
FROM final_lists a JOIN final_lists b USING (season, team_id)
WHERE a.system_name < b.system_name
GROUP BY system_a, system_b
