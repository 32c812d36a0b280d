"""Reference DuckDB SQL implementations of some reports in ``queries``, used by the tests to verify their results."""

FILL_IN_MIDDLE_SQL = r"""
WITH tokenized AS (
    SELECT doc_id, coalesce(text, '') AS source,
        regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS tokens,
        [('0x' || substr(sha256(concat('42:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM documents
),
drawn AS (
    SELECT *, len(tokens) AS n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low, greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE
            WHEN source = '' OR regexp_matches(source, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
            WHEN draws[4] % 100 < 80 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM tokenized
),
cut AS (
    SELECT *, [
        coalesce(array_to_string(part, ''), '') FOR part IN [tokens[:low], tokens[low + 1:high], tokens[high + 1:]]
    ] AS parts
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(parts[1])) AS prefix_chars,
    if(form = 'plain', NULL, length(parts[2])) AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || parts[1] || '<S>' || parts[3] || '<M>' || parts[2]
        WHEN 'spm' THEN '<S>' || parts[3] || '<P>' || parts[1] || '<M>' || parts[2]
        ELSE source
    END) AS output_sha256,
    sha256(source) AS restored_sha256
FROM cut
"""

_NEAREST_CENTROID_CTE = """
nearest_{0} AS MATERIALIZED (
    SELECT vec_id, point, cluster,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(point, centre)]) AS distance
    FROM points, centroids_{0}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_CTE = """
centroids_{1} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centre) AS centre
    FROM centroids_{0} LEFT JOIN (
        SELECT cluster, list(component ORDER BY place) AS mean
        FROM (
            SELECT cluster, place, floor(sum(point[place]) / count())::BIGINT AS component
            FROM nearest_{0}, range(1, 65) AS places(place)
            GROUP BY cluster, place
        )
        GROUP BY cluster
    ) USING (cluster)
)"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster, point AS centre
    FROM points
    QUALIFY cluster < 8
),
{"".join(f"{_NEAREST_CENTROID_CTE},{_UPDATE_CENTROIDS_CTE},".format(iteration, iteration + 1) for iteration in range(10))}
{_NEAREST_CENTROID_CTE.format(10)}
SELECT vec_id, cluster, distance::BIGINT AS distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia,
    sha256(array_to_string(centre, ',')) AS centroid_sha256
FROM nearest_10 JOIN centroids_10 USING (cluster)
"""
