-- uses: dispatch_readings
SELECT gym_name, run_at, scraper, reading
FROM dispatch_readings
