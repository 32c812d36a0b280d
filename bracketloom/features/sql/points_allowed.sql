-- uses: regular_sides
SELECT *, opp_points / games AS oppg,
    CASE WHEN least(points, opp_points) >= 0 AND points + opp_points > 0
        THEN pow(points, 11.5) / (pow(points, 11.5) + pow(opp_points, 11.5)) END AS pythag_wins
FROM (
    SELECT season, team_id, count(DISTINCT row_id) AS games,
        sum(coalesce(points, 0))::BIGINT AS points, sum(coalesce(opp_points, 0))::BIGINT AS opp_points
    FROM regular_sides
    GROUP BY season, team_id
)
