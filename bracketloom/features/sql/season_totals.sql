SELECT season, team_id,
    count(DISTINCT (day_num, won)) AS games,
    count(DISTINCT day_num) FILTER (won) AS wins,
    coalesce(sum(COLUMNS(* EXCLUDE (season, team_id, day_num, won))), 0)::BIGINT
FROM (
    SELECT season, w_team_id AS team_id, day_num, true AS won, w_score AS total_score,
        w_fgm AS fgm, w_fga AS fga, w_fgm3 AS fgm3, w_fga3 AS fga3, w_ftm AS ftm, w_fta AS fta,
        w_or AS orb, w_dr AS drb, w_ast AS ast, w_to AS tov, w_stl AS stl, w_blk AS blk, w_pf AS fouls
    FROM box_scores
    UNION ALL
    SELECT season, l_team_id, day_num, false, l_score,
        l_fgm, l_fga, l_fgm3, l_fga3, l_ftm, l_fta, l_or, l_dr, l_ast, l_to, l_stl, l_blk, l_pf
    FROM box_scores
)
GROUP BY season, team_id
