-- uses: all_matchups, stats_feature_set, rank_feature_set
SELECT output_name, season, count() AS n_rows, count() FILTER (y = -1) AS n_candidates,
    count() FILTER (unmatched) AS n_unmatched, n_columns
FROM (
    SELECT 'raw_feats_stats' AS output_name, 33 AS n_columns, season, NULL AS y, false AS unmatched
    FROM stats_feature_set
    UNION ALL
    SELECT 'raw_feats_rank', 22, season, NULL, false FROM rank_feature_set
    UNION ALL
    SELECT 'stats_data', 126, m.season, y, h.team_id IS NULL OR a.team_id IS NULL
    FROM all_matchups m
    LEFT JOIN stats_feature_set h ON h.season = m.season AND h.team_id = h_team_id
    LEFT JOIN stats_feature_set a ON a.season = m.season AND a.team_id = a_team_id
    UNION ALL
    SELECT 'rank_data', 81, m.season, y, h.team_id IS NULL OR a.team_id IS NULL
    FROM all_matchups m
    LEFT JOIN rank_feature_set h ON h.season = m.season AND h.team_id = h_team_id
    LEFT JOIN rank_feature_set a ON a.season = m.season AND a.team_id = a_team_id
)
GROUP BY ALL
