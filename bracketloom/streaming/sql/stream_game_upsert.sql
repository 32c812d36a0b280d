SELECT season, day_num, w_team_id, l_team_id, row_id, w_score, l_score, w_loc, num_ot, count() OVER game AS n_versions
FROM regular_games
WINDOW game AS (PARTITION BY season, day_num, w_team_id, l_team_id)
QUALIFY row_number() OVER (game ORDER BY received_at DESC, row_id DESC) = 1
