-- uses: points_allowed
SELECT * EXCLUDE (pythag_wins),
    EXISTS (
        FROM regular_games g
        WHERE g.season = p.season AND p.team_id IN (w_team_id, l_team_id) AND received_at >= TIMESTAMP '2022-01-01'
    ) AS refreshed
FROM points_allowed p
