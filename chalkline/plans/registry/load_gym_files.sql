WITH documents AS (
    SELECT doc_id, CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') THEN doc END AS doc FROM gym_files),
entries AS (
    FROM (SELECT doc_id, unnest(json_keys(doc)) AS gym_name, unnest(json_extract(doc, '$.*')) AS entry,
                 generate_subscripts(json_keys(doc), 1) AS place
          FROM documents)
    QUALIFY place = max(place) OVER (PARTITION BY doc_id, gym_name)),
typed AS (
    SELECT doc_id, gym_name,
           [CASE WHEN json_type(entry, field) = 'VARCHAR' THEN json_extract_string(entry, field) END
            FOR field IN ['$.url', '$.location', '$.function']] AS texts,
           [CASE WHEN json_type(entry, field) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN json_extract(entry, field)::DOUBLE END
            FOR field IN ['$.lat', '$.long']] AS numbers
    FROM entries)
SELECT doc_id, gym_name, texts[1] AS url, texts[2] AS city, texts[3] AS scraper, numbers[1] AS lat, numbers[2] AS lon,
       CASE WHEN list_count(texts) < 3 OR list_contains(texts, '') OR list_count(numbers) < 2 THEN 'missing_field'
            WHEN scraper NOT IN ('json', 'pointer', 'bar', 'board', 'counter', 'frame') THEN 'scraper'
            WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'coordinates' END AS problem
FROM typed
UNION ALL BY NAME
SELECT doc_id, '' AS gym_name, 'document' AS problem FROM documents WHERE doc IS NULL
