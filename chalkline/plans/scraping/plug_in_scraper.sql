-- uses: scrape_pages, dispatch_readings
WITH meters AS (
    SELECT gym_name, run_at, regexp_extract(body, '<meter value="(\d+)" max="(\d+)"', ['value', 'maximum']) AS meter
    FROM scrape_pages)
SELECT gym_name, run_at, scraper,
       if(scraper = 'meter',
          coalesce(100 * try_cast(meter.value AS HUGEINT) // nullif(try_cast(meter.maximum AS HUGEINT), 0), 0)::VARCHAR,
          reading) AS reading
FROM dispatch_readings JOIN meters USING (gym_name, run_at)
