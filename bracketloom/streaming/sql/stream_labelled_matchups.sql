-- uses: labelled_games, season_rates, points_allowed
SELECT row_id, g.season, match_id, h_team_id, a_team_id, y,
    hr.win_perc - ar.win_perc AS win_perc_diff, hp.pythag_wins - ap.pythag_wins AS pythag_wins_diff,
    (0.35 * hr.ppg + 0.65 * ap.oppg) - (0.35 * ar.ppg + 0.65 * hp.oppg) AS exp_score
FROM labelled_games g
LEFT JOIN season_rates hr ON hr.season = g.season AND hr.team_id = h_team_id
LEFT JOIN season_rates ar ON ar.season = g.season AND ar.team_id = a_team_id
LEFT JOIN points_allowed hp ON hp.season = g.season AND hp.team_id = h_team_id
LEFT JOIN points_allowed ap ON ap.season = g.season AND ap.team_id = a_team_id
