WITH RECURSIVE doc_words AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_no, doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM doc_words
), postings AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no AS origin, other.row_no AS target
    FROM postings one JOIN postings other ON one.shingle = other.shingle AND one.row_no <> other.row_no
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT target, doc_id FROM reached JOIN links ON origin = row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT row_no, min(doc_id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
