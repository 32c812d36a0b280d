-- uses: model_values
SELECT feature, count(x) AS n_finite,
    CASE WHEN max(x) - min(x) >= 1e-9 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y) END AS correlation
FROM (SELECT feature, y, if(season < 2021 AND isfinite(value), value, NULL) AS x FROM model_values)
GROUP BY feature
