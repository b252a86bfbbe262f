-- uses: scrape_pages, hall_records
WITH own AS (
    FROM hall_records WHERE contains(gym_name, hall) QUALIFY place = min(place) OVER (PARTITION BY gym_name, run_at))
SELECT gym_name, run_at, hall, coalesce(reading, '0') AS reading
FROM scrape_pages LEFT JOIN own USING (gym_name, run_at)
WHERE scraper = 'board'
