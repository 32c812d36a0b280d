-- uses: file_headers
-- Each value under each heading, and the types that it fits. A file without data lines has a null line per heading.
SELECT *,
    CASE
        WHEN value IS NULL THEN ['void', 'boolean', 'bigint', 'double', 'string']
        WHEN lower(value) IN ('true', 'false') THEN ['boolean', 'string']
        WHEN try_cast(if(regexp_full_match(value, '[+-]?[0-9]+'), value, NULL) AS BIGINT) IS NOT NULL
            THEN ['bigint', 'double', 'string']
        WHEN regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN ['double', 'string']
        ELSE ['string']
    END AS fits
FROM (
    SELECT headings.* EXCLUDE (width), line,
        if(fields[position] IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null'), NULL, fields[position]) AS value
    FROM (
        SELECT file_id, file_name, len(header) AS width,
            generate_subscripts(header, 1)::INT AS position, unnest(header) AS column_name
        FROM file_headers
    ) AS headings
    LEFT JOIN (FROM file_lines WHERE line_number > 1) AS data
        ON data.file_id = headings.file_id AND len(fields) <= width
)
