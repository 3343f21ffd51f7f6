"""DuckDB reference SQL for the deterministic corpus queries, used to verify results in tests."""

_LOWERCASE_TEXT = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
    'abcdefghijklmnopqrstuvwxyz')"""
_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key_col: str, words_expr: str, n: int) -> str:
    """Return SQL for the n-gram (``phrase``) of up to ``n`` words at each position (``place``)."""
    return f"""
    SELECT {key_col}, place,
        list(word) OVER (PARTITION BY {key_col} ORDER BY place ROWS BETWEEN CURRENT ROW
            AND {n - 1} FOLLOWING) AS phrase
    FROM (SELECT {key_col}, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT {key_col}, {words_expr} AS words FROM {table}))"""


BEST_MATCHES = f"""
WITH words AS (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS word FROM documents),
postings AS (
    SELECT doc_id, word, count(*) AS frequency,
        sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY word) AS holders
    FROM words GROUP BY doc_id, word),
corpus AS (
    SELECT count(*) AS n, (SELECT count(*) FROM words) / count(*) AS mean_length FROM documents),
scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum((
        ln(1 + (n - d.holders + 0.5) / (d.holders + 0.5)) * d.frequency * 2.2
        / (d.frequency + 1.2 * (0.25 + 0.75 * d.length / mean_length))
    )::DECIMAL(30, 15))::DOUBLE AS score
    FROM postings q JOIN postings d USING (word), corpus
    WHERE q.doc_id % 100 = 0 GROUP BY q.doc_id, d.doc_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10"""

URL_VERDICTS = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(verdict, site, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE phrases AS ({_ngrams_sql("documents", "doc_id", _WHITESPACE_WORDS, 3)}),
sets AS (SELECT DISTINCT doc_id, phrase FROM phrases WHERE len(phrase) = 3 OR place = 1),
entries AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM entries a JOIN entries b USING (phrase)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM entries) USING (doc_id)"""

BENCHMARK_OVERLAP = f"""
WITH ahead AS ({_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_WORDS, 10)}),
items AS ({_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_WORDS, 10)}),
windows AS (SELECT item_id, phrase, len(phrase) AS size FROM items WHERE size = 10 OR place = 1),
places AS (
    SELECT doc_id, place, phrase[:size] AS phrase FROM ahead, (SELECT DISTINCT size FROM windows)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM places JOIN windows USING (phrase)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS ids
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len({_ALPHANUMERIC_WORDS}) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(ids, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)"""
