"""DuckDB reference queries for some of the corpus jobs. They assume unique document ids."""


def _words(table: str, key_col: str, text_expr: str, pattern: str) -> str:
    return f"SELECT {key_col}, regexp_extract_all(coalesce({text_expr}, ''), '{pattern}') AS words FROM {table}"


def _ascii_lower(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SHARED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (SELECT *, {_ascii_lower(f"trim(line, {_WHITESPACE})")} AS line_key FROM lines),
judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
        AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH docs AS ({_words("documents", "doc_id", "text", _WORD_PATTERN)}),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
repeats AS (
    SELECT doc_id, word, place, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_HITS = f"""
WITH docs AS ({_words("documents", "doc_id", _ascii_lower("text"), _NORMALIZED_WORD_PATTERN)}),
items AS ({_words("benchmark", "item_id", _ascii_lower("text"), _NORMALIZED_WORD_PATTERN)}),
doc_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
item_words AS (
    SELECT item_id, least(len(words), 10) AS width, unnest(words) AS word, generate_subscripts(words, 1) AS item_place
    FROM items
),
agreements AS (
    SELECT doc_id, item_id, width, place, place - item_place AS diagonal,
        place - row_number() OVER (PARTITION BY doc_id, item_id, place - item_place ORDER BY place) AS run
    FROM doc_words JOIN item_words USING (word)
),
hits AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id, item_id, diagonal, run) AS run_length
    FROM agreements QUALIFY run_length >= width
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(place) > 0 AS contaminated, coalesce(max(run_length), 0) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
