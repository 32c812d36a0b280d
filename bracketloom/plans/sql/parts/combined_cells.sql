-- uses: combined_feature_set
FROM (SELECT * EXCLUDE (year_trend), ppg AS scored, oppg AS allowed FROM combined_feature_set)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (season, team_id, scored, allowed))))
