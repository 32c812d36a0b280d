-- uses: regular_sides
SELECT row_id, win, dense_rank() OVER (ORDER BY season, day_num, row_id) - 1 AS game_seq,
    season, day_num, team_id, opp_team_id, points, opp_points
FROM regular_sides
