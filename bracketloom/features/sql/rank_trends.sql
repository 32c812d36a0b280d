-- uses: current_rank_pivot, rank_history, preseason_rank
SELECT season, team_id, avg_rank_c, avg_rank_l31, avg_rank_l61, avg_rank_l91,
    coalesce(nullif(avg_rank_l31 / avg_rank_c, 'nan'::DOUBLE), worst) AS rank_l31_delta,
    coalesce(nullif(avg_rank_l61 / avg_rank_c, 'nan'::DOUBLE), worst) AS rank_l61_delta,
    rank_l61_delta AS rank_l91_delta,
    avg_rank_pre,
    coalesce(nullif(avg_rank_pre / avg_rank_c, 'nan'::DOUBLE), worst) AS avg_rank_exp
FROM (
    SELECT season, team_id, worst, coalesce(COLUMNS('^avg_rank_'), worst)
    FROM (SELECT *, max(avg_rank_c) OVER () AS worst FROM current_rank_pivot)
    LEFT JOIN rank_history USING (season, team_id)
    LEFT JOIN preseason_rank USING (season, team_id)
)
