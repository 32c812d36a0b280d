-- uses: team_spine, entry_seeds
SELECT season, team_id, coalesce(seed, 16)::DOUBLE AS tourn_seed
FROM team_spine LEFT JOIN entry_seeds USING (season, team_id)
WHERE season >= 2003
