-- uses: all_matchups, rank_feature_set
WITH features AS (
    SELECT * EXCLUDE (year_trend) FROM rank_feature_set
), names AS (
    SELECT list_value(UNPACK(alias(COLUMNS(* EXCLUDE (season, team_id, one))))) AS names
    FROM (SELECT 1 AS one) LEFT JOIN features ON false
), packed AS (
    SELECT season, team_id, list_value(*COLUMNS(* EXCLUDE (season, team_id))) AS cells FROM features
)
SELECT *, h_value - a_value AS diff, if(a_value = 0, h_value, h_value / a_value) AS ratio
FROM (
    SELECT m.*, unnest((FROM names)) AS feature, unnest(h.cells) AS h_value, unnest(a.cells) AS a_value
    FROM all_matchups m
    LEFT JOIN packed h ON h.season = m.season AND h.team_id = h_team_id
    LEFT JOIN packed a ON a.season = m.season AND a.team_id = a_team_id
)
