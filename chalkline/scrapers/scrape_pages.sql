-- uses: last_attempts
-- One row per scrape with the pages of its first two requests, null unless they succeeded.
SELECT gym_name, run_at, scraper,
       bool_or(request_no = 1 AND ok) AS first_ok,
       max(url) FILTER (request_no = 1) AS url,
       max(body) FILTER (request_no = 1 AND ok) AS body,
       max(body) FILTER (request_no = 2 AND ok) AS second_body
FROM last_attempts
GROUP BY ALL
