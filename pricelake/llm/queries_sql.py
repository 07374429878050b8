"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1 : i + 5], ' ')
    )) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

BACKOFF_SCORES_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), ngrams AS (
    SELECT doc_id, n, unnest(range(greatest(n, 1), len(words) + 1)) AS place,
           unnest(list_transform(range(greatest(n, 1), len(words) + 1),
               lambda i: coalesce(array_to_string(words[i - n + 1 : i], ' '), ''))) AS ngram
    FROM (SELECT *, unnest(range(4)) AS n FROM texts)
), counted AS (
    SELECT doc_id, n, place,
           count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS uses
    FROM ngrams
), options AS (
    SELECT doc_id, place, n, 1 / (uses + 1) AS share FROM counted WHERE n = 0
    UNION ALL
    SELECT g.doc_id, g.place, g.n, g.uses / context.uses
    FROM counted g JOIN counted context
      ON context.doc_id = g.doc_id AND context.n = g.n - 1
     AND context.place = g.place - (g.n > 1)::INT
    WHERE g.uses > 0
), scored AS (
    SELECT doc_id, log10(arg_max(share, n)) + (least(place, 3) - max(n)) * log10(0.4) AS score
    FROM options GROUP BY doc_id, place
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(score), 0) AS log10_score,
       pow(10, -avg(score)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
