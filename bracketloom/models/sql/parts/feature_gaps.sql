-- uses: model_values
-- All that fitted_gap_fills returns but the fitted model's loss.
SELECT feature, coalesce(avg(value) FILTER (season < 2021 AND isfinite(value)), 0) AS fill_value,
    count() FILTER (season < 2021 AND isfinite(value) IS NOT TRUE) AS n_train_gaps,
    count() FILTER (season = 2021 AND isfinite(value) IS NOT TRUE) AS n_holdout_gaps
FROM model_values
GROUP BY feature
