-- uses: labelled_games, opponent_features, season_rates
WITH scoring AS (
    SELECT season, team_id, coalesce(ppg, 0) AS ppg, oppg
    FROM opponent_features LEFT JOIN season_rates USING (season, team_id)
)
SELECT row_id, g.season, h_team_id, a_team_id, h.ppg AS hppg, a.ppg AS appg, h.oppg AS hoppg, a.oppg AS aoppg,
    (0.35 * hppg + 0.65 * aoppg) - (0.35 * appg + 0.65 * hoppg) AS exp_score,
    (0.4 * hppg + 0.6 * aoppg) - (0.4 * appg + 0.6 * hoppg) AS exp_points
FROM labelled_games g
JOIN scoring h ON h.season = g.season AND h.team_id = h_team_id
JOIN scoring a ON a.season = g.season AND a.team_id = a_team_id
