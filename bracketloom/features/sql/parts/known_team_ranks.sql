-- uses: known_teams, entry_seeds, rank_trends
SELECT season, team_id, played, coalesce(seed, 16)::DOUBLE AS tourn_seed,
    coalesce(COLUMNS(* EXCLUDE (season, team_id, played, seed, worst)), worst)
FROM (
    SELECT *, (SELECT max(avg_rank_c) FROM current_rank_pivot) AS worst
    FROM known_teams
    LEFT JOIN entry_seeds USING (season, team_id)
    LEFT JOIN (SELECT * EXCLUDE (avg_rank_c) FROM current_rank_pivot) USING (season, team_id)
    LEFT JOIN rank_trends USING (season, team_id)
    WHERE season >= 2003
)
