-- uses: labelled_games, combined_feature_set
WITH strengths AS (
    SELECT season, team_id, baseline, CASE WHEN value > 0 THEN if(baseline = 'pythag', value, 1 / value) END AS strength
    FROM (
        SELECT season, team_id, tourn_seed AS seed, avg_rank_c AS rank, pythag_wins AS pythag FROM combined_feature_set
    )
    UNPIVOT INCLUDE NULLS (value FOR baseline IN (seed, rank, pythag))
)
SELECT season, baseline, count() AS n_games, avg(-ln(greatest(q, 1e-15))) AS log_loss,
    avg(if(abs(q - 0.5) <= 1e-12, 0.5, (q > 0.5)::DOUBLE)) AS accuracy
FROM (
    SELECT g.season, w.baseline, coalesce(w.strength / (w.strength + l.strength), 0.5) AS q
    FROM labelled_games g
    JOIN strengths w ON w.season = g.season AND w.team_id = w_team_id
    JOIN strengths l ON l.season = g.season AND l.team_id = l_team_id AND l.baseline = w.baseline
)
GROUP BY season, baseline
