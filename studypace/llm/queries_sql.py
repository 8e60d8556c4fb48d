"""Brute-force DuckDB reference implementations of the corpus queries, intended for small tables.

The last four cover only the columns that do not depend on glob patterns, a trained model, a template or a seed.
"""

import string

from studypace.llm.lexical_search import TERM
from studypace.llm.words import WORD_PATTERN


def _lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


_WORDS = f"regexp_extract_all({_lower("coalesce(text, '')")}, '{WORD_PATTERN}')"
_TERMS = f"regexp_extract_all({_lower("coalesce(text, '')")}, '{TERM}')"

_FINITE_VECTORS = """(
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding))"""

_REACHABILITY_CTE = """reached(one, other) AS (
        SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one)"""

EMBEDDING_NEAR_DEDUP = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        FROM {_FINITE_VECTORS} WHERE len(list_filter(vector, lambda x: x != 0)) > 0),
    links AS MATERIALIZED (
        SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b
        ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
    {_REACHABILITY_CTE}
    SELECT *, vec_id = component_id AS kept FROM (
        SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
               least(vec_id, (SELECT min(other) FROM reached WHERE one = vec_id)) AS component_id
        FROM embeddings)"""

EXACT_TOP_K = f"""
    WITH usable AS MATERIALIZED (
        SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM {_FINITE_VECTORS})
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM (SELECT a.vec_id AS query_id, b.vec_id, list_inner_product(a.vector, b.vector)::BIGINT AS score
          FROM usable a JOIN usable b ON a.vec_id != b.vec_id WHERE a.vec_id % 50 = 0)
    QUALIFY rank <= 5"""

NGRAM_JACCARD_JOIN = f"""
    WITH RECURSIVE sets AS MATERIALIZED (
        SELECT doc_id, list_distinct(list_transform(
            range(greatest(len(words) - 3, least(len(words), 1))),
            lambda i: array_to_string(words[i + 1 : i + 4], ' '))) AS shingles
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
    postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other, a.size + b.size = 2 * count(*) AS same
        FROM postings a JOIN postings b USING (shingle) GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    {_REACHABILITY_CTE}
    SELECT doc_id, len(shingles) AS n_shingles,
           least(doc_id, (SELECT min(other) FROM reached WHERE one = doc_id)) AS component_id,
           least(doc_id, (SELECT min(other) FROM links WHERE one = doc_id AND same)) AS class_id
    FROM sets"""

_NEAREST_CENTROIDS = """
    SELECT round, vec_id, vector, min({'distance': list_sum(list_transform(
        list_zip(vector, centroid), lambda x: (x[1] - x[2]) * (x[1] - x[2])))::BIGINT, 'cluster': cluster}) AS nearest
    FROM usable, centroids"""

CENTROID_CLUSTERS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, list_transform(vector, lambda x: floor(1024 * x)::BIGINT) AS vector
        FROM {_FINITE_VECTORS} WHERE len(vector) = 64),
    centroids(round, cluster, centroid) AS (
        FROM (SELECT 0, (row_number() OVER (ORDER BY sha256('3:' || vec_id)) - 1)::INT AS cluster, vector
              FROM usable QUALIFY cluster < 8)
        UNION ALL
        SELECT round + 1, cluster, coalesce(moved, centroid) FROM centroids LEFT JOIN (
            SELECT cluster, list(mean ORDER BY axis) AS moved FROM (
                SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean FROM (
                    SELECT nearest.cluster AS cluster, unnest(vector) AS x, generate_subscripts(vector, 1) AS axis
                    FROM ({_NEAREST_CENTROIDS} GROUP BY ALL))
                GROUP BY ALL)
            GROUP BY ALL) USING (cluster)
        WHERE round < 10),
    members AS (SELECT round, vec_id, unnest(nearest) FROM ({_NEAREST_CENTROIDS} WHERE round = 10 GROUP BY ALL))
    SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
           (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
    FROM members JOIN centroids USING (round, cluster)"""

BENCHMARK_SEARCH = f"""
    WITH postings AS MATERIALIZED (
        SELECT doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS size
        FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY doc_id, term),
    totals AS (SELECT count(DISTINCT doc_id) AS texts, sum(tf)::BIGINT AS terms FROM postings),
    weights AS (
        SELECT term, floor(1000 * ln((2 * texts + 2) / (2 * count(*) + 1)))::BIGINT AS weight
        FROM postings, totals GROUP BY term, texts),
    scores AS (
        SELECT item_id, doc_id,
               sum(weight * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * size * texts // terms))))::BIGINT AS score
        FROM (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark)
        JOIN weights USING (term) JOIN postings USING (term), totals GROUP BY ALL)
    SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
    FROM scores WHERE score > 0 QUALIFY rank <= 20"""

SITE_RULE_VERDICTS = f"""
    WITH rules(verdict, site, prefix) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
               ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
    SELECT page_id, host, path, site || prefix AS rule, verdict
    FROM (SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
                 regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path FROM pages)
    LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, crc32(doc_id::TEXT) % 7 = 2 AS held_out, unnest(list_append({_WORDS}, '')) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           fsum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

CHAT_DIGESTS = """
    SELECT conv_id, n_turns, sha256(turns) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
    FROM (SELECT conv_id, count(*) AS n_turns,
                 string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY turn, speaker, said) AS turns,
                 string_agg(if(speaker = 'assistant', said, ''), '' ORDER BY turn, speaker, said) AS loss
          FROM (SELECT conv_id, turn, coalesce(role, '') AS speaker, coalesce(text, '') AS said FROM conversations)
          GROUP BY conv_id)"""

SOURCE_SIZES = f"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)"""
