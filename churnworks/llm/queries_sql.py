"""Naive DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

URL_VERDICTS = """
    WITH rules(rule_host, rule_path, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
            ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
    ), places AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
    FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS places FROM split
    ), shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
        FROM placed QUALIFY place < places OR places = 1
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), common AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
    ), reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
    FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
