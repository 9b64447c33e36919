"""DuckDB reference SQL for the named corpus queries, written for clarity rather than scale."""

_LOWERCASE_TEMPLATE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWERCASE_TEMPLATE.format("text")
_WORD = r"'[^\x20\x09-\x0D]+'"
_PLAIN_WORD = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

LINK_COUNTS_SQL = f"""
WITH grams AS (
    SELECT DISTINCT doc_id, words[i : i + 4] AS gram
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS i
        FROM (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents)
    )
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (gram) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id, count(other) AS n_links FROM documents LEFT JOIN links USING (doc_id) GROUP BY doc_id
"""

BACKOFF_SCORES_SQL = f"""
WITH placed AS (
    SELECT *, lag(w3) OVER reading AS w2, lag(w3, 2) OVER reading AS w1
    FROM (
        SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS i
        FROM (SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD}) AS words FROM documents)
    )
    WINDOW reading AS (PARTITION BY doc_id ORDER BY i)
), counted AS (
    SELECT doc_id, i,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS c0,
        count(w3) OVER (PARTITION BY w3) - count(w3) OVER (PARTITION BY w3, doc_id) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM placed
), scored AS (
    SELECT doc_id, c1, least(i, 3) - sign(c1) - sign(c2) - sign(c3) AS steps_back,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER reading WHEN c2 > 0 THEN c2 / lag(c1) OVER reading
             ELSE greatest(c1, 1) / c0 END AS ratio
    FROM counted
    WINDOW reading AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (steps_back > 0) AS n_backed_off,
    count(*) FILTER (c1 = 0) AS n_unknown, coalesce(sum(log10(ratio * pow(4e-1, steps_back))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH windows AS (
    SELECT item_id, words[i : i + 9] AS passage
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS i
        FROM (SELECT item_id, regexp_extract_all({_TEXT}, {_PLAIN_WORD}) AS words FROM benchmark)
        WHERE len(words) > 0
    )
), texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_PLAIN_WORD}) AS words FROM documents
), passages AS (
    SELECT doc_id, i, words[i : i + size - 1] AS passage
    FROM (SELECT *, generate_subscripts(words, 1) AS i FROM texts)
    JOIN (SELECT DISTINCT len(passage) AS size FROM windows) ON i + size - 1 <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + len(passage))) AS place
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

RULE_STATISTICS_SQL = f"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (
        SELECT doc_id, unnest(range(i, i + 5)) AS place
        FROM (
            FROM (SELECT doc_id, words, unnest(generate_series(1, len(words) - 4)) AS i FROM texts)
            QUALIFY count(*) OVER (PARTITION BY doc_id, words[i : i + 4]) > 1
        )
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(body) - length(regexp_replace(body, {_WORD}, '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""

WINNING_RULES_SQL = f"""
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), places AS (
    SELECT page_id, {_LOWERCASE_TEMPLATE.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM places LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
