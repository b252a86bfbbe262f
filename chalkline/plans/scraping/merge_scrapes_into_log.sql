-- uses: timed_log, stream_ingest_scrapes
WITH both_sides AS (
    SELECT gym_name, ts, occupancy, weather_temp, weather_status, false AS scraped
    FROM timed_log WHERE ts IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY gym_name, ts)
    UNION ALL
    SELECT gym_name, slot, occupancy, weather_temp, weather_status, true FROM stream_ingest_scrapes)
SELECT * EXCLUDE (scraped),
       CASE WHEN count(*) OVER same_key = 2 THEN 'updated' WHEN scraped THEN 'inserted' ELSE 'kept' END AS outcome
FROM both_sides
WINDOW same_key AS (PARTITION BY gym_name, ts)
QUALIFY scraped = max(scraped) OVER same_key
