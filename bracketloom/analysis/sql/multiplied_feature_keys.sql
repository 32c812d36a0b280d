-- uses: team_spine, stats_feature_set, rank_feature_set
SELECT season, team_id, coalesce(COLUMNS('^n_|_rows$'), 0)
FROM team_spine
LEFT JOIN (SELECT season, team_id, count() AS n_titles FROM conference_champions GROUP BY ALL) USING (season, team_id)
LEFT JOIN (SELECT season, team_id, count() AS n_conferences FROM major_conference_flags GROUP BY ALL)
    USING (season, team_id)
LEFT JOIN (SELECT season, team_id, count() AS n_spells FROM team_coaches GROUP BY ALL) USING (season, team_id)
LEFT JOIN (SELECT season, team_id, count() AS n_entries FROM bracket_entries GROUP BY ALL) USING (season, team_id)
LEFT JOIN (SELECT season, team_id, count() AS stats_rows FROM stats_feature_set GROUP BY ALL) USING (season, team_id)
LEFT JOIN (SELECT season, team_id, count() AS rank_rows FROM rank_feature_set GROUP BY ALL) USING (season, team_id)
WHERE stats_rows > 1 OR rank_rows > 1
