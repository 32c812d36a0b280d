-- uses: combined_cells
SELECT feature_a, feature_b, count(x) AS n_finite,
    CASE WHEN least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(x, y) END AS correlation
FROM (
    SELECT a.feature AS feature_a, b.feature AS feature_b, isfinite(a.value) AND isfinite(b.value) AS usable,
        if(usable, a.value, NULL) AS x, if(usable, b.value, NULL) AS y
    FROM combined_cells a JOIN combined_cells b USING (season, team_id)
    WHERE a.feature < b.feature
)
GROUP BY feature_a, feature_b
