-- uses: scrape_pages
WITH pattern AS (SELECT '(?s)<div class="sys-hall-title">(.*?)</div>.*?Ropes:.*?(\d*)%.*?Blocks:.*?(\d*)%' AS record),
pages AS (
    SELECT gym_name, run_at, url, regexp_extract_all(body, record, 1) AS titles,
           regexp_extract_all(body, record, 2) AS ropes, regexp_extract_all(body, record, 3) AS blocks
    FROM scrape_pages, pattern WHERE scraper = 'board')
SELECT gym_name, run_at, url, generate_subscripts(titles, 1) AS place, replace(unnest(titles), 'KB ', '') AS hall,
       unnest(blocks) || '/' || unnest(ropes) AS reading
FROM pages
