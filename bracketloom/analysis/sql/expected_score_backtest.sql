-- uses: expected_score
WITH games AS (
    SELECT e.*, if(h_team_id = w_team_id, 1, -1) * (w_score::BIGINT - l_score) AS margin
    FROM expected_score e JOIN tourney_games USING (row_id)
    WHERE e.season >= 2003
), errors AS (
    SELECT weight_pct, weight_pct / 100 AS w,
        (w * hppg + (1 - w) * aoppg) - (w * appg + (1 - w) * hoppg) - margin AS miss
    FROM range(0, 101, 5) weights (weight_pct) LEFT JOIN games ON true
)
SELECT weight_pct::INT AS weight_pct, count(miss) AS n_games, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM errors
GROUP BY weight_pct
