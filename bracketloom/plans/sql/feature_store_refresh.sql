-- uses: combined_cells
SELECT season, team_id, feature, earlier.value AS old_value, combined_cells.value AS new_value
FROM (
    WITH regular_games AS (FROM main.regular_games WHERE received_at < '2022-03-07'),
        rankings AS (FROM main.rankings WHERE received_at < '2022-03-07')
    FROM (
        -- repeats: combined_cells
    )
) AS earlier
JOIN combined_cells USING (season, team_id, feature)
WHERE old_value IS DISTINCT FROM new_value AND coalesce(abs(new_value - old_value) > 1e-9, true)
