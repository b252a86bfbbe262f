-- uses: scrape_pages, page_elements
WITH pointers AS (
    SELECT gym_name, run_at, [a.value FOR a IN attributes IF a.name = 'style'][1] AS style
    FROM page_elements
    WHERE element = 'div'
      AND list_contains(regexp_split_to_array([a.value FOR a IN attributes IF a.name = 'class'][1], '\s+'),
           'pointer-image')
    QUALIFY place = min(place) OVER (PARTITION BY gym_name, run_at))
SELECT gym_name, run_at, coalesce(nullif(regexp_extract(style, 'left: 0*(\d+)%', 1), ''), '0') AS reading
FROM scrape_pages LEFT JOIN pointers USING (gym_name, run_at)
WHERE scraper = 'pointer'
