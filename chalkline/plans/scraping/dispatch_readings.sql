-- uses: scrape_pages, extract_json_gauge, pointer_offsets, extract_bar_areas
-- uses: extract_hall_board, extract_capacity_counters, framed_offsets
WITH readings AS (
    SELECT gym_name, run_at, reading FROM extract_json_gauge
    UNION ALL SELECT gym_name, run_at, reading FROM pointer_offsets
    UNION ALL SELECT gym_name, run_at, reading FROM extract_bar_areas
    UNION ALL SELECT gym_name, run_at, reading FROM extract_hall_board
    UNION ALL SELECT gym_name, run_at, occupancy::VARCHAR FROM extract_capacity_counters
    UNION ALL SELECT gym_name, run_at, reading FROM framed_offsets)
SELECT gym_name, run_at, scraper, reading,
       CASE WHEN reading IS NULL THEN 'no_scraper' WHEN regexp_matches(reading, '[1-9]') THEN 'ok'
            ELSE 'zero' END AS outcome
FROM scrape_pages LEFT JOIN readings USING (gym_name, run_at)
