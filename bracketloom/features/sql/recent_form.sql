-- uses: last_ten_games
SELECT season, team_id, count() AS games_l10, count() FILTER (won) AS wins_l10, wins_l10 / 10 AS win_perc_l10
FROM last_ten_games
GROUP BY season, team_id
