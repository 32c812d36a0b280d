-- uses: season_totals
SELECT season, team_id, coalesce(nullif(COLUMNS(* EXCLUDE (season, team_id)), 'nan'::DOUBLE), 0)
FROM (
    SELECT season, team_id, wins / games AS win_perc, total_score / games AS ppg,
        fgm / fga AS fg_perc, fgm3 / fga3 AS fg3_perc, ftm / fta AS ft_perc,
        (orb + drb) / games AS rb_pg, orb / games AS orb_pg, drb / games AS drb_pg,
        ast / games AS apg, ast / tov AS ast_tov, tov / games AS tov_pg, stl / games AS stl_pg,
        (stl + orb) / tov AS second_chance, ast / fgm AS p_fgm_ast,
        blk / games AS blk_pg, blk / fouls AS blk_to_fouls, fouls / games AS fouls_pg,
        total_score / (2 * (fga + 0.44::DOUBLE * fta)) AS tsp
    FROM season_totals
)
