-- uses: model_input
SELECT row_id, season, y, unnest(['h' || feature, 'a' || feature, feature || '_diff', feature || '_ratio']) AS feature,
    unnest([h_value, a_value, diff, ratio]) AS value
FROM model_input
UNION ALL
SELECT row_id, season, y, 'exp_points', exp_points FROM model_input WHERE feature = 'ppg'
