-- uses: regular_sides
SELECT season, team_id, count() FILTER (win = 1) AS close_wins, count() FILTER (win = 0) AS close_losses,
    avg(win) AS close_win_perc
FROM regular_sides
WHERE row_id IN (SELECT row_id FROM regular_games WHERE w_score::BIGINT - l_score <= 10 OR num_ot > 0)
GROUP BY season, team_id
