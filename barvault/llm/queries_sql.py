"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS = r"""(
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

REPEATED_PASSAGES = f"""
    WITH docs AS {_WORDS},
    starts AS (SELECT doc_id, words, unnest(range(1, len(words) - 48)) AS first FROM docs),
    windows AS (SELECT doc_id, first, md5(array_to_string(words[first:first + 49], ' ')) AS passage
        FROM starts),
    repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    removed AS (SELECT DISTINCT doc_id, unnest(range(first, first + 50)) AS place FROM repeats),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM docs),
    kept AS (SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
        FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(rest, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc_id)"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS first
        FROM docs WHERE len(words) > 0),
    shingles AS (SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
        FROM starts),
    sizes AS (SELECT doc_id, count(shingle) AS size
        FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    pairs AS (SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL),
    links AS (SELECT pairs.doc_id, other
        FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.size + b.size - shared)),
    reachable(doc_id, other) AS (
        SELECT doc_id, doc_id FROM docs
        UNION SELECT reachable.doc_id, links.other
        FROM reachable JOIN links ON links.doc_id = reachable.other)
    SELECT doc_id, size AS n_shingles,
        (SELECT min(other) FROM reachable WHERE doc_id = sizes.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE doc_id = sizes.doc_id) AS n_links
    FROM sizes"""

CHAT_TRANSCRIPTS = """
    WITH turns AS (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
        FROM conversations WHERE conv_id IS NOT NULL),
    keyed AS (SELECT *, sha256(concat_ws(':', length(role), role, text)) AS content,
        (row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, content) - 1) // 10000
            AS part
        FROM turns),
    logs AS (SELECT conv_id, string_agg(content, '' ORDER BY turn NULLS LAST, content) AS log
        FROM keyed GROUP BY conv_id),
    maximal AS (SELECT min(conv_id) AS conv_id, count(*) AS n_logged FROM logs
        WHERE NOT EXISTS (FROM logs longer
            WHERE starts_with(longer.log, logs.log) AND longer.log <> logs.log)
        GROUP BY log)
    SELECT conv_id, part, count(*) AS n_turns, n_logged,
        string_agg('<|im_start|>' || replace(role, '<|im_', '<| im_') || chr(10)
            || replace(text, '<|im_', '<| im_') || '<|im_end|>' || chr(10),
            '' ORDER BY turn NULLS LAST, content) AS text,
        count(*) OVER (PARTITION BY conv_id) AS n_parts
    FROM keyed JOIN maximal USING (conv_id) GROUP BY conv_id, part, n_logged"""

_ASSIGNED = """
    members{round} AS MATERIALIZED (
        SELECT place, vec_id, vector, cluster, centroid,
            list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2])
                FOR pair IN list_zip(vector, centroid)])::BIGINT AS distance
        FROM points, centroids{round}
        QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1)"""

_MOVED = """
    means{round} AS (
        SELECT cluster, list((total - (total % n + n) % n) // n ORDER BY axis)::BIGINT[] AS mean
        FROM (SELECT cluster, axis, sum(vector[axis]) AS total, count(*) AS n
            FROM members{round}, range(1, 65) axes(axis) GROUP BY ALL)
        GROUP BY cluster),
    centroids{next} AS MATERIALIZED (SELECT cluster, coalesce(mean, centroid) AS centroid
        FROM centroids{round} LEFT JOIN means{round} USING (cluster))"""

_ROUNDS = ",".join(
    f"{_ASSIGNED},{_MOVED}".format(round=n, next=n + 1) for n in range(5)
)

EMBEDDING_CLUSTERS = f"""
    WITH points AS MATERIALIZED (
        SELECT row_number() OVER () AS place, vec_id,
            [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
    centroids0 AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY sha256('2:' || vec_id) NULLS LAST, vector) - 1
            AS cluster, vector AS centroid
        FROM points QUALIFY cluster < 40),
    {_ROUNDS}, {_ASSIGNED.format(round=5)}
    SELECT vec_id, cluster::INTEGER AS cluster, distance,
        (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
        (sum(distance) OVER ())::BIGINT AS inertia,
        sha256(array_to_string(centroid, ',')) AS centroid_sha256
    FROM members5"""

URL_VERDICTS = """
    WITH rules(domain, prefix, verdict) AS (VALUES
        ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
    addresses AS (
        SELECT row_number() OVER () AS place, page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(domain || prefix) DESC) = 1"""
