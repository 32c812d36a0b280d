-- uses: stats_feature_set
SELECT column_name, count(value) AS n_values, count() FILTER (isinf(value)) AS n_infinite,
    avg(finite) AS mean, stddev_samp(finite) AS std, min(finite) AS min_value,
    quantile_cont(finite, 0.25) AS p25, quantile_cont(finite, 0.5) AS p50, quantile_cont(finite, 0.75) AS p75,
    max(finite) AS max_value
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS finite
    -- The row of nulls keeps every column in the result when the feature set is empty.
    FROM (SELECT COLUMNS(*)::DOUBLE FROM stats_feature_set UNION ALL BY NAME SELECT NULL AS season)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
GROUP BY column_name
