-- uses: coach_tenure, prior_tourney_record
SELECT row_id, season, team_id, n_yrs_at_school::DOUBLE AS n_yrs_at_school, coach_tot_yrs::DOUBLE AS coach_tot_yrs,
    coalesce(prev_wins, 0)::DOUBLE AS prev_wins,
    CASE WHEN prev_total IS NOT NULL AND coach_name IS NOT NULL AND sum(prev_total) OVER coach > 0
        THEN sum(prev_wins) OVER coach / sum(prev_total) OVER coach ELSE 0 END AS coach_cum_wp,
    CASE WHEN sum(prev_total) OVER team > 0
        THEN sum(prev_wins) OVER team / sum(prev_total) OVER team ELSE 0 END AS school_cum_wp
FROM coach_tenure JOIN prior_tourney_record USING (row_id, season, team_id)
WINDOW coach AS (PARTITION BY coach_name ORDER BY season, row_id),
    team AS (PARTITION BY team_id ORDER BY season, row_id)
