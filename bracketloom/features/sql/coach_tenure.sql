SELECT row_id, season, team_id, coach_name,
    count(coach_name) OVER (PARTITION BY team_id, coach_name ORDER BY season, row_id) AS n_yrs_at_school,
    count(coach_name) OVER (PARTITION BY coach_name ORDER BY season, row_id) AS coach_tot_yrs
FROM team_coaches
