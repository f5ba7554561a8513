"""Reference DuckDB SQL defining the expected results of some of the built-in corpus queries.

The queries are written for clarity rather than scale, and read from the `documents` and `benchmark` views.
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES_SQL = f"""
    SELECT
        doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
    WINDOW equal AS (PARTITION BY lowered)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
    item_windows AS (
        SELECT item_id, size, unnest([
            {{'item_start': i, 'run': array_to_string(words[i + 1 : i + size], ' ')}}
            FOR i IN range(len(words) - size + 1)
        ], recursive := true)
        FROM items WHERE size > 0
    ),
    doc_words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs),
    doc_windows AS (
        SELECT doc_id, start, array_to_string(ahead[1 : size], ' ') AS run
        FROM (
            SELECT *, list(word) OVER (
                PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
            ) AS ahead
            FROM doc_words
        )
        JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(ahead)
    ),
    hits AS (SELECT DISTINCT doc_id, item_id, start, item_start, size FROM doc_windows JOIN item_windows USING (run)),
    matches AS (
        SELECT doc_id, item_id, min(start) AS start, count(*) + size - 1 AS length
        FROM (
            SELECT *, start - row_number() OVER (
                PARTITION BY doc_id, item_id, start - item_start ORDER BY start
            ) AS chain
            FROM hits
        )
        GROUP BY doc_id, item_id, size, start - item_start, chain
    ),
    summary AS (
        SELECT
            doc_id, len(list_distinct(flatten(list(range(start, start + length))))) AS n_hit,
            list_sort(list(DISTINCT item_id)) AS item_ids, max(length) AS longest_match, min(start) AS first_hit
        FROM matches GROUP BY doc_id
    )
    SELECT
        doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
        sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, first_hit IS NOT NULL AS contaminated,
        coalesce(longest_match, 0) AS longest_match, first_hit
    FROM docs LEFT JOIN summary USING (doc_id)
"""
