SELECT page_captures.*, scraper, coalesce(http_status = 200, false) AS ok
FROM page_captures LEFT JOIN gyms USING (gym_name)
QUALIFY row_number() OVER (PARTITION BY gym_name, run_at, request_no ORDER BY capture_id DESC) = 1
