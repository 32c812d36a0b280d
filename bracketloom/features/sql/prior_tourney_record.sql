-- uses: tourney_record
SELECT row_id, season, team_id,
    lag(coalesce(wins, 0)) OVER team AS prev_wins,
    lag(coalesce(losses, 0)) OVER team AS prev_losses,
    lag(coalesce(total_games, 0)) OVER team AS prev_total
FROM team_coaches LEFT JOIN tourney_record USING (season, team_id)
WINDOW team AS (PARTITION BY team_id ORDER BY season, row_id)
