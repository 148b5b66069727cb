"""Brute-force reference implementations of the exact corpus queries, in DuckDB SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_CONNECTED_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT a, b FROM links UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, least(id, min(other)) AS root FROM reach GROUP BY id)"""

RESPONSES_AND_REVISITS_SQL = """
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN response END AS refers_to
FROM (SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS response,
             payload_bytes >= 1000 AND page_id < response AS is_revisit
      FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
                   sha1(coalesce(html, '')) AS payload_digest
            FROM pages))
"""

VECTOR_GROUPS_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON len(x.v) = len(y.v) AND x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) END >= 0.95),
{_CONNECTED_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, vec_id = coalesce(root, vec_id) AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

REPEATED_PASSAGES_SQL = f"""
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS w FROM documents)),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM words QUALIFY place + 12 <= n),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS removed
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)))
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), ''))
           AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

SHINGLE_GROUPS_SQL = f"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS w FROM documents)),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                     ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
          FROM words QUALIFY place + 4 <= n OR place = 1)),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))),
{_CONNECTED_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       coalesce(root, doc_id) AS component_id, doc_id = coalesce(root, doc_id) AS kept
FROM documents d LEFT JOIN components ON id = doc_id
"""
