-- uses: labelled_games, season_rates, points_allowed
WITH sides AS (
    SELECT row_id, g.season, g.team_id, g.points, ln(g.points) AS y, ln(ppg) AS x1, ln(oppg) AS x2
    FROM (
        SELECT row_id, season, unnest([w_team_id, l_team_id]) AS team_id, unnest([l_team_id, w_team_id]) AS opponent,
            unnest([w_score, l_score]) AS points
        FROM labelled_games
    ) g
    JOIN season_rates own ON own.season = g.season AND own.team_id = g.team_id
    JOIN points_allowed opp ON opp.season = g.season AND opp.team_id = opponent
    WHERE g.season BETWEEN 2003 AND 2021 AND g.points > 0 AND ppg > 0 AND oppg > 0
), separated AS (
    -- What x1 leaves unexplained of x2 is uncorrelated with x1, so two simple regressions add up to the full one.
    SELECT *, x2 - regr_intercept(x2, x1) FILTER (season < 2021) OVER ()
        - x1 * regr_slope(x2, x1) FILTER (season < 2021) OVER () AS rest
    FROM sides
), fit AS (
    SELECT regr_intercept(y, x1) AS b0, regr_slope(y, x1) AS b1,
        CASE WHEN max(abs(rest)) > 1e-9 THEN regr_slope(y, rest) END AS b2
    FROM separated
    WHERE season < 2021 AND isfinite(rest)
)
SELECT row_id, team_id, points, b0 + b1 * x1 + b2 * rest AS log_prediction, exp(log_prediction) AS predicted_points
FROM separated, fit
WHERE season = 2021
