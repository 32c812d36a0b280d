-- uses: regular_sides
SELECT row_id, win, season, day_num, team_id,
    count() OVER earlier AS games_before, avg(win) OVER earlier AS win_perc_before,
    avg(points) OVER earlier AS ppg_before, avg(opp_points) OVER earlier AS oppg_before
FROM regular_sides
WINDOW earlier AS (
    PARTITION BY season, team_id ORDER BY day_num::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
