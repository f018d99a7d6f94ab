"""DuckDB SQL reference implementations of selected queries, intended for small tables."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_FOLDED_WORDS = (
    rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NORMALIZED_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _numbered_words_ctes(words_expr: str, ngram_size: int) -> str:
    """Build the ``lists`` and ``words`` CTEs. ``ahead`` holds the n-gram starting at each word."""
    return f"""
    lists AS (SELECT doc_id, {words_expr} AS words FROM documents),
    words AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
        ) AS ahead
        FROM (
            SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                unnest(range(len(words))) AS place
            FROM lists
        )
    )"""


BENCHMARK_OVERLAP_SQL = f"""
WITH {_numbered_words_ctes(_FOLDED_WORDS, 10)},
items AS (SELECT item_id, {_FOLDED_WORDS} AS words FROM benchmark),
passages AS (
    SELECT item_id, size, array_to_string(words[start + 1 : start + size], ' ') AS passage
    FROM (
        SELECT *, least(10, len(words)) AS size, unnest(range(greatest(1, len(words) - 9))) AS start
        FROM items WHERE len(words) > 0
    )
),
hits AS (
    SELECT doc_id, item_id, place, size FROM words JOIN passages ON ahead = passage
    UNION ALL
    SELECT doc_id, item_id, place, size
    FROM words JOIN passages
        ON word = split_part(passage, ' ', 1) AND size < 10 AND starts_with(ahead, passage || ' ')
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, place + unnest(range(size)) AS hit FROM hits)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM lists LEFT JOIN found USING (doc_id)
"""

REPEATED_WORDS_SQL = f"""
WITH {_numbered_words_ctes(_NORMALIZED_WORDS, 35)},
judged AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY ahead) > 1 AS is_repeat
    FROM words
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM judged
),
found AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT goes) AS kept
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM lists LEFT JOIN found USING (doc_id)
"""
