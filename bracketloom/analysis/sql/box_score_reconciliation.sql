WITH results AS (
    SELECT DISTINCT ON (season, day_num, w_team_id, l_team_id) * FROM regular_games ORDER BY row_id DESC
), boxes AS (
    SELECT DISTINCT ON (season, day_num, w_team_id, l_team_id) * FROM box_scores ORDER BY row_id DESC
)
SELECT season, day_num, w_team_id, l_team_id,
    CASE
        WHEN b.row_id IS NULL THEN 'no_box_score'
        WHEN r.row_id IS NULL THEN 'no_result'
        WHEN r.w_score IS DISTINCT FROM b.w_score OR r.l_score IS DISTINCT FROM b.l_score THEN 'scores_differ'
    END AS problem,
    r.w_score, r.l_score, b.w_score AS box_w_score, b.l_score AS box_l_score
FROM results r FULL JOIN boxes b USING (season, day_num, w_team_id, l_team_id)
WHERE problem IS NOT NULL AND season IN (SELECT season FROM box_scores)
