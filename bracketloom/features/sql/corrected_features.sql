-- uses: team_spine, recent_form, current_rank_pivot, rank_history, unranked_fill_by_season
SELECT *, avg_rank_l91 / nullif(avg_rank_c, 0) AS rank_l91_delta
FROM (
    SELECT season, team_id, coalesce(wins_l10 / games_l10, 0) AS win_perc_l10,
        coalesce(avg_rank_c, season_fill) AS avg_rank_c, coalesce(avg_rank_l91, season_fill) AS avg_rank_l91
    FROM team_spine
    LEFT JOIN recent_form USING (season, team_id)
    LEFT JOIN current_rank_pivot USING (season, team_id)
    LEFT JOIN rank_history USING (season, team_id)
    LEFT JOIN unranked_fill_by_season USING (season)
    WHERE season >= 2003
)
