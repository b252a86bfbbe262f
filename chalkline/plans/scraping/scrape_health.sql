-- uses: dispatch_readings
SELECT gym_name, scraper, n_captures, n_failed, n_retries, n_scrapes, n_ok, n_zero, last_ok_at
FROM (SELECT gym_name, count(DISTINCT capture_id) AS n_captures,
             count(DISTINCT capture_id) FILTER (http_status IS DISTINCT FROM 200) AS n_failed,
             count(DISTINCT capture_id) - count(DISTINCT (run_at, request_no)) AS n_retries
      FROM page_captures GROUP BY gym_name)
JOIN (SELECT gym_name, scraper, count(*) AS n_scrapes, count(*) FILTER (outcome = 'ok') AS n_ok,
             count(*) FILTER (outcome = 'zero') AS n_zero, max(run_at) FILTER (outcome = 'ok') AS last_ok_at
      FROM dispatch_readings GROUP BY gym_name, scraper) USING (gym_name)
