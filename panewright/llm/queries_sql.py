"""Brute-force reference implementations of the deduplication queries in DuckDB SQL."""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), word AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passage AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage FROM word
), judged AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM passage
), covered AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW
    ) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

LINE_DEDUP_SQL = r"""
WITH line AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS raw,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
), bare AS (
    SELECT *, trim(raw, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM line
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 8 AS removed FROM bare
)
SELECT doc_id, count(*) FILTER (bare <> '') AS n_lines, count(*) FILTER (removed) AS n_removed,
    CASE WHEN count(raw) > 0 THEN coalesce(string_agg(raw, chr(10) ORDER BY place) FILTER (NOT removed), '') END
        AS kept_text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), word AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingle AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER following, lead(word, 2) OVER following) AS shingle
    FROM word WINDOW following AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared FROM shingle a JOIN shingle b USING (shingle)
    GROUP BY ALL
), link AS (
    SELECT one, other FROM overlap JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN link ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sized JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), link AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, other FROM reach JOIN link ON one = reached
)
SELECT vec_id, (SELECT count(*) FROM link WHERE one = vec_id) AS n_links, min(reached) AS component_id,
    min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""
