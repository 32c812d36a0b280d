SELECT season, team_id, try_cast(regexp_extract(bracket_code, '(?s)^.([0-9][0-9]|[0-9]$)', 1) AS INT) AS seed
FROM bracket_entries
