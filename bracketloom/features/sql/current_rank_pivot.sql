-- uses: trusted_system_ranks
SELECT season, team_id,
    coalesce(max(rank) FILTER (system_name = 'POM'), avg(rank)) AS pom,
    coalesce(max(rank) FILTER (system_name = 'RPI'), avg(rank)) AS rpi,
    coalesce(max(rank) FILTER (system_name = 'AP'), avg(rank)) AS ap,
    coalesce(max(rank) FILTER (system_name = 'NET'), avg(rank)) AS net,
    coalesce(max(rank) FILTER (system_name = 'KPK'), avg(rank)) AS kpk,
    coalesce(max(rank) FILTER (system_name = 'MAS'), avg(rank)) AS mas,
    coalesce(max(rank) FILTER (system_name = 'SAG'), avg(rank)) AS sag,
    coalesce(max(rank) FILTER (system_name = 'USA'), avg(rank)) AS usa,
    coalesce(max(rank) FILTER (system_name = 'MOR'), avg(rank)) AS mor,
    avg(rank) AS avg_rank_c
FROM (
    SELECT season, team_id, system_name, avg(ordinal_rank) AS rank
    FROM trusted_system_ranks
    WHERE season BETWEEN 2003 AND 2022 AND ranking_day_num = 133 AND ordinal_rank IS NOT NULL
    GROUP BY ALL
)
GROUP BY season, team_id
