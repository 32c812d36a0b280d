-- uses: delivered_names
WITH spellings AS (
    SELECT DISTINCT written AS spelling, team_id AS given_team_id, text
    FROM delivered_names
    WHERE file_name = 'team_spellings.csv'
),
register AS (
    SELECT team_id, text AS name FROM delivered_names WHERE file_name = 'teams.csv'
    UNION
    SELECT team_id, nullif(lower(trim(team_name, ' ')), '') FROM teams
),
-- DuckDB's levenshtein counts bytes, so each pair is spelled with one byte for each of its characters.
pairs AS (
    SELECT text, name, team_id,
        array_to_string(list_distinct(regexp_extract_all(text || name, '(?s).')), '') AS letters,
        array_to_string([chr(code::INT + 1) FOR code IN range(127)], '') AS bytes
    FROM (SELECT DISTINCT text FROM spellings) JOIN register ON abs(length(text) - length(name)) <= 2
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY distance, team_id) AS position
    FROM (
        SELECT text, team_id,
            min(levenshtein(translate(text, letters, bytes), translate(name, letters, bytes))) AS distance
        FROM pairs
        GROUP BY ALL
    )
    WHERE distance <= 2
    QUALIFY position <= 3
)
SELECT spelling, given_team_id, coalesce(position, 0)::INT AS position, team_id, distance::INT AS distance
FROM spellings LEFT JOIN nearest USING (text)
