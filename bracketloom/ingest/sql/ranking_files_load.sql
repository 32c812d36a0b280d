-- uses: file_headers
SELECT file_id, try_cast(texts[1] AS INT) AS season, try_cast(texts[2] AS INT) AS ranking_day_num, system_name,
    try_cast(texts[3] AS BIGINT) AS team_id, try_cast(texts[4] AS INT) AS ordinal_rank
FROM (
    SELECT file_id, fields[list_position(header, 'SystemName')] AS system_name,
        [fields[list_position(header, name)] FOR name IN ['Season', 'RankingDayNum', 'TeamID', 'OrdinalRank']] AS texts
    FROM file_headers JOIN file_lines USING (file_id, stage, file_name)
    WHERE stage = 2 AND file_name = 'rankings.csv' AND line_number > 1 AND len(fields) = len(header)
        AND list_has_all(header, ['Season', 'RankingDayNum', 'SystemName', 'TeamID', 'OrdinalRank'])
)
WHERE system_name <> '' AND list_bool_and([regexp_full_match(text, '(-?[0-9]+)?') FOR text IN texts])
    AND season IS NOT NULL AND ranking_day_num IS NOT NULL AND team_id IS NOT NULL
    AND (ordinal_rank IS NOT NULL OR texts[4] = '')
