WITH doc_words AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM item_words WHERE width > 0
), doc_windows AS (
    SELECT row_no, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM doc_words JOIN (SELECT DISTINCT width FROM item_windows) ON len(words) >= width
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(place, place + width)) AS word
        FROM doc_windows JOIN item_windows USING (width, phrase)
    )
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM doc_words LEFT JOIN hits USING (row_no)
