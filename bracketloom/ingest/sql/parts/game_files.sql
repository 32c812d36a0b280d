-- uses: file_headers
SELECT * EXCLUDE (fault),
    coalesce(
        fault,
        if(list_has_all(header, ['Season', 'DayNum', 'WTeamID', 'WScore', 'LTeamID', 'LScore', 'NumOT']),
            'loaded', 'missing_column')
    ) AS status
FROM file_headers
WHERE file_name = 'regular_games.csv'
