SELECT * EXCLUDE (received_at), received_at >= TIMESTAMP '2021-07-01' AS from_new_delivery
FROM rankings
QUALIFY row_number() OVER (
    PARTITION BY season, ranking_day_num, system_name, team_id ORDER BY received_at DESC, ordinal_rank NULLS LAST
) = 1
