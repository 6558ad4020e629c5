"""DuckDB reference implementations of the queries that can be expressed in SQL. Used only in tests.

The SQL assumes that ids are unique and not null.
"""

from tillhouse.llm.quality_rules import INSULTS

_WHITESPACE = r"\x20\x09-\x0D"
_WORDS = f"regexp_extract_all(coalesce(text, ''), '[^{_WHITESPACE}]+')"

QUALITY_VERDICTS = rf"""
WITH letter_runs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, md5(text) AS digest,
        unnest(regexp_extract_all(lower(text), '\pL+')) AS word
    FROM documents
), learnt AS (
    SELECT lang, word, count(DISTINCT digest) FILTER (toxic = 1) AS toxic_texts
    FROM letter_runs JOIN labels USING (doc_id) WHERE toxic IS NOT NULL GROUP BY lang, word
    HAVING toxic_texts >= 3 AND 10 * toxic_texts >= 9 * count(DISTINCT digest)
), abuse AS (
    SELECT doc_id, count(*) AS blocked FROM letter_runs LEFT JOIN learnt USING (lang, word)
    WHERE toxic_texts IS NOT NULL OR word IN {INSULTS} GROUP BY doc_id
), split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^{_WHITESPACE}]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place,
        word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1),
        range(3) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[{_WHITESPACE}]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(lines) AS n_lines, len(regexp_extract_all(text, '\p{{Lu}}')) AS capitals,
        len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS letterless,
        coalesce(blocked, 0) AS insults
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN abuse USING (doc_id)
), judged AS (
    SELECT *, (n_words < 50)::BIGINT + 2 * (2 * n_repeat_words > n_words)::BIGINT
        + 4 * (word_chars NOT BETWEEN 3 * n_words AND 12 * n_words)::BIGINT
        + 8 * (10 * n_symbols > n_words)::BIGINT
        + 16 * (n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines)::BIGINT
        + 32 * (5 * letterless > n_words)::BIGINT + 64 * (5 * capitals > 2 * word_chars)::BIGINT
        + 128 * (insults >= 2 AND 500 * insults >= n_words)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures % 4 > 0 AS base_failed, failures = 0 AS kept, failures, 3 AS policy_version
FROM judged"""

BOILERPLATE_FREE_TEXTS = rf"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g') AS trimmed
    FROM (SELECT doc_id, source, md5(text) AS digest,
              unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''))
), spread AS (
    SELECT trimmed, count(DISTINCT [source]) AS sites, count(DISTINCT digest) AS texts,
        trimmed <> '' AND (sites >= 10 OR length(trimmed) >= 20 AND sites >= 5 AND texts >= 5)
            AS is_boilerplate
    FROM lines GROUP BY trimmed
), stripped AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate), '') AS rest
    FROM lines JOIN spread USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, text) AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN stripped USING (doc_id)"""


def _five_word_shingles(table: str, key: str) -> str:
    shingle = " || ' ' || ".join(
        f"lead(word, {offset}) OVER own" for offset in range(5)
    )
    return rf"""(
    SELECT DISTINCT {key}, {shingle} AS shingle
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {table}))
    WINDOW own AS (PARTITION BY {key} ORDER BY place) QUALIFY shingle IS NOT NULL)"""


def _space_delimited_words(table: str, key: str) -> str:
    return rf"""(
    SELECT {key}, len(words) AS n_words, ' ' || array_to_string(words, ' ') || ' ' AS spaced
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {table}))"""


BENCHMARK_CONTAMINATION = f"""
WITH items AS MATERIALIZED {_five_word_shingles("benchmark", "item_id")},
shingles AS MATERIALIZED {_five_word_shingles("documents", "doc_id")},
sizes AS (SELECT item_id, count(*) AS size FROM items GROUP BY item_id),
overlaps_found AS (
    SELECT doc_id, item_id, count(*) AS shared FROM items JOIN shingles USING (shingle) GROUP BY ALL
), matches AS (
    SELECT doc_id, item_id, shared / size AS share
    FROM overlaps_found JOIN sizes USING (item_id) WHERE 5 * shared >= 4 * size
    UNION ALL
    SELECT doc_id, item_id, 1
    FROM {_space_delimited_words("benchmark", "item_id")} item, {_space_delimited_words("documents", "doc_id")} doc
    WHERE item.n_words BETWEEN 1 AND 4 AND contains(doc.spaced, item.spaced)
), leaks AS (
    SELECT doc_id, list(item_id ORDER BY item_id) AS ids, max(share) AS containment
    FROM matches GROUP BY doc_id
)
SELECT doc_id, ids IS NOT NULL AS contaminated, coalesce(ids, []) AS item_ids, containment
FROM documents LEFT JOIN leaks USING (doc_id)"""
