-- uses: scrape_pages
WITH found AS (
    SELECT gym_name, run_at,
           [nullif(digits, '') FOR digits IN regexp_extract_all(body, '<span data-value="(\d*)"', 1)] AS counters
    FROM scrape_pages WHERE scraper = 'counter'),
pairs AS (SELECT *, CASE WHEN len(counters) = 2 AND list_count(counters) = 2 THEN counters END AS pair FROM found)
SELECT gym_name, run_at, try_cast(pair[1] AS BIGINT) AS visitors, try_cast(pair[2] AS BIGINT) AS free_places,
       coalesce(trunc(pair[1]::DOUBLE / nullif(pair[2]::DOUBLE + pair[1]::DOUBLE, 0) * 100), 0)::INT AS occupancy
FROM pairs
