-- uses: known_teams, close_game_rate, recent_form, points_allowed, season_rates
SELECT * EXCLUDE (ppg), coalesce(nullif(ppg / oppg, 'nan'::DOUBLE), 0) AS ppg_oppg_ratio
FROM (
    SELECT season, team_id,
        coalesce(close_win_perc, 0) AS close_win_perc,
        coalesce(win_perc_l10, (SELECT avg(oppg) FROM points_allowed), 0) AS win_perc_l10,
        coalesce(oppg, (SELECT avg(oppg) FROM points_allowed), 0) AS oppg,
        coalesce(pythag_wins, (SELECT avg(pythag_wins) FROM points_allowed), 0) AS pythag_wins,
        coalesce(ppg, 0) AS ppg
    FROM known_teams
    LEFT JOIN close_game_rate USING (season, team_id)
    LEFT JOIN recent_form USING (season, team_id)
    LEFT JOIN points_allowed USING (season, team_id)
    LEFT JOIN season_rates USING (season, team_id)
)
