-- uses: regular_sides
WITH RECURSIVE margins AS (
    SELECT season, team_id, opp_team_id, points::BIGINT - opp_points AS margin
    FROM regular_sides
    WHERE team_id <> opp_team_id AND margin IS NOT NULL
), ratings AS (
    SELECT DISTINCT 0 AS pass, season, team_id, 0::BIGINT AS games, 0::DOUBLE AS avg_margin, 0::DOUBLE AS rating
    FROM margins
    UNION ALL
    SELECT pass + 1, m.season, m.team_id, count(), avg(margin), (sum(margin) + sum(rating)) / (count() + 1)
    FROM margins m JOIN ratings r ON r.season = m.season AND r.team_id = m.opp_team_id
    WHERE pass < 20
    GROUP BY pass, m.season, m.team_id
)
SELECT * EXCLUDE (pass) FROM ratings WHERE pass = 20
