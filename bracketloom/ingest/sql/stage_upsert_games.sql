-- uses: loaded_games
WITH kept AS (
    SELECT * FROM loaded_games
    WHERE stage IN (1, 2)
    QUALIFY row_number() OVER (
        PARTITION BY stage, season, day_num, w_team_id, l_team_id
        ORDER BY w_score DESC NULLS LAST, l_score DESC NULLS LAST, num_ot DESC NULLS LAST
    ) = 1
)
SELECT season, day_num, w_team_id, l_team_id, w_score, l_score, num_ot,
    CASE
        WHEN count() OVER game = 1 THEN if(stage = 2, 'inserted', 'retained')
        WHEN count(DISTINCT (w_score, l_score, num_ot)) OVER game = 1 THEN 'unchanged'
        ELSE 'updated'
    END AS change_type
FROM kept
WINDOW game AS (PARTITION BY season, day_num, w_team_id, l_team_id)
QUALIFY stage = max(stage) OVER game
