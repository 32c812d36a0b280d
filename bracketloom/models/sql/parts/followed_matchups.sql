-- uses: all_matchups, combined_feature_set
-- All that team_prediction_lookup returns but the fitted model's probabilities.
SELECT asked.team_id, match_id, season, if(asked.team_id = h_team_id, a_team_id, h_team_id) AS opp_team_id,
    team_name AS opp_team_name, bool_or(y <> -1) AS played
FROM (
    SELECT team_id FROM combined_feature_set WHERE season = 2022 AND tourn_seed = 1
    UNION
    SELECT unnest([1124, 1228, 1417])
) AS asked
JOIN all_matchups ON asked.team_id IN (h_team_id, a_team_id)
LEFT JOIN teams ON teams.team_id = if(asked.team_id = h_team_id, a_team_id, h_team_id)
WHERE season BETWEEN 2021 AND 2022
GROUP BY ALL
