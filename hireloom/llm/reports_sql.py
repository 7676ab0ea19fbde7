"""Brute-force DuckDB reference queries for some of the reports, intended for small tables."""

_ASSIGNMENT_CTE = """
assigned_{n} AS (
    SELECT vec_id, vector, cluster, centroid,
        list_sum(list_transform(list_zip(vector, centroid),
                                lambda p: (p[1] - p[2]) * (p[1] - p[2])))::BIGINT AS distance
    FROM vectors, centroids_{n}
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)"""

_CENTROID_UPDATE_CTE = """
means_{n} AS (
    SELECT cluster, list(((total - (total % size + size) % size) // size)::BIGINT
                         ORDER BY axis) AS centroid
    FROM (SELECT cluster, axis, sum(x) AS total, count(*) AS size
          FROM (SELECT cluster, unnest(vector) AS x, unnest(range(64)) AS axis FROM assigned_{n})
          GROUP BY ALL)
    GROUP BY cluster
), centroids_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(m.centroid, c.centroid) AS centroid
    FROM centroids_{n} c LEFT JOIN means_{n} m USING (cluster)
)"""

CLUSTER_MEMBERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster,
        vector AS centroid
    FROM vectors QUALIFY cluster < 16
), {",".join(f"{_ASSIGNMENT_CTE},{_CENTROID_UPDATE_CTE}".format(n=n, next=n + 1) for n in range(3))},
{_ASSIGNMENT_CTE.format(n=3)}
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place < greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
