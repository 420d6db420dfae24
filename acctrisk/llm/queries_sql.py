"""Brute-force DuckDB SQL reference implementations for some of the corpus queries."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _ngrams_sql(length: int | str, source: str = "docs") -> str:
    """Build SQL that explodes each word list ``w`` into n-grams of ``length`` words, with a 1-based ``start``."""
    starts = f"range(1, len(w) - {length} + 2)"
    phrases = f"list_transform({starts}, lambda i: array_to_string(w[i : i + {length} - 1], ' '))"
    return f"SELECT * EXCLUDE (w), unnest({starts}) AS start, unnest({phrases}) AS phrase FROM {source}"


# The columns of ``document_quality`` that do not depend on the configurable rules.
QUALITY_COUNTS = rf"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
twins AS (FROM ({_ngrams_sql(5)}) QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
repeats AS (SELECT doc_id, count(DISTINCT start + step) AS n FROM twins, range(5) steps(step) GROUP BY doc_id),
texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs JOIN texts USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS w, least(len(w), 13) AS size FROM benchmark WHERE size > 0),
sized AS (FROM docs, (SELECT DISTINCT size FROM items)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
    FROM ({_ngrams_sql("size", "sized")}) d JOIN ({_ngrams_sql("size", "items")}) USING (phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n, count(DISTINCT item) AS m,
           string_agg(DISTINCT item, ',' ORDER BY item) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n, 0) AS n_hit, coalesce(m, 0) AS n_items,
       sha256(coalesce(ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_LOWER_WORDS} AS w, least(len(w), 5) AS size FROM documents WHERE size > 0),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_ngrams_sql("size")})),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (phrase) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def _remove_repeats_sql(length: int) -> str:
    return f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
repeats AS (FROM ({_ngrams_sql(length)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
removed AS (SELECT DISTINCT doc_id, start + step AS place FROM repeats, range({length}) steps(step)),
words AS (SELECT doc_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


REPEATED_SUBSTRINGS = _remove_repeats_sql(13)

# The count columns of ``repeated_passages``.
REPEATED_PASSAGE_COUNTS = (
    f"SELECT doc_id, n_words, n_removed FROM ({_remove_repeats_sql(50)})"
)

# The record-level columns of ``page_captures``. Each Base32 digit encodes five bits from a group of five hex digits.
PAGE_RECORDS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY payload) AS last
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)
       ]), '') AS payload_digest,
       if(page_id = last, 'response', 'revisit') AS record_type, nullif(last, page_id) AS refers_to
FROM payloads
"""

LANGUAGE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM documents, unnest(regexp_split_to_array({_LOWER}, '[.,;:!?\x0A-\x0D]')) cut(piece)
),
totals AS (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang),
sized AS (FROM pieces, range(1, 6) sizes(size)),
counts AS MATERIALIZED (SELECT lang, phrase, size, count(*) AS f FROM ({_ngrams_sql("size", "sized")}) GROUP BY ALL),
candidates AS (SELECT lang, phrase, string_split(phrase, ' ') AS w, f AS a FROM counts WHERE size > 1 AND f >= 100),
cuts AS (
    SELECT lang, phrase, a, k, array_to_string(w[:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS tail
    FROM candidates, unnest(range(1, len(w))) places(k)
),
scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts x ON x.lang = c.lang AND x.phrase = head JOIN counts y ON y.lang = c.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored s
WHERE NOT EXISTS (
    FROM candidates c
    WHERE c.lang = s.lang AND c.a = s.a AND c.phrase <> s.phrase
      AND contains(' ' || c.phrase || ' ', ' ' || s.phrase || ' ')
)
QUALIFY rank <= 2000
"""

# The integer columns of ``whitened_embeddings``, assuming equal-length vectors that span at least 32 dimensions.
EMBEDDING_DEVIATIONS = """
WITH entries AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS dim,
           floor(64 * unnest(embedding)::DOUBLE)::BIGINT + 1000000 AS x
    FROM embeddings WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)
),
gaps AS (SELECT vec_id, count(*) OVER d AS n, n * x - sum(x) OVER d AS gap FROM entries WINDOW d AS (PARTITION BY dim))
SELECT vec_id, component::INT AS component, n, deviation
FROM (SELECT vec_id, n, sum(gap * gap)::BIGINT AS deviation FROM gaps GROUP BY ALL), range(1, 33) components(component)
"""
