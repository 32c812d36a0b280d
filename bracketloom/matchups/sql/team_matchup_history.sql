-- uses: labelled_games
SELECT g.team_id,
    row_number() OVER (PARTITION BY g.team_id ORDER BY season DESC, day_num DESC, row_id DESC)::INT AS recency,
    own.team_name, row_id, season, match_id, opp_team_id, opp.team_name AS opp_team_name, g.team_id = w_team_id AS won
FROM (
    SELECT *, unnest([h_team_id, a_team_id]) AS team_id, unnest([a_team_id, h_team_id]) AS opp_team_id
    FROM labelled_games
) g
LEFT JOIN teams own ON own.team_id = g.team_id
LEFT JOIN teams opp ON opp.team_id = g.opp_team_id
