-- uses: file_headers
SELECT file_id, file_name,
    coalesce(array_to_string([name FOR name IN needed IF NOT list_contains(header, name)], ','), '') AS missing_columns,
    len([name FOR name IN header IF NOT list_contains(needed, name)])::INT AS n_extra,
    missing_columns = '' AS usable
FROM file_headers
JOIN (
    VALUES ('regular_games.csv', ['Season', 'DayNum', 'WTeamID', 'WScore', 'LTeamID', 'LScore', 'NumOT']),
        ('rankings.csv', ['Season', 'RankingDayNum', 'SystemName', 'TeamID', 'OrdinalRank']),
        ('team_coaches.csv', ['Season', 'TeamID', 'CoachName']),
        ('bracket_entries.csv', ['Season', 'BracketCode', 'TeamID', 'LeagueID']),
        ('teams.csv', ['TeamID', 'TeamName'])
) formats (file_name, needed) USING (file_name)
