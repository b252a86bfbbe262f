-- uses: scrape_pages
WITH gauges AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS gauge,
           trim(regexp_extract(second_body, '(?s)style="margin-left:(.*?)%"', 1), E' \t\r\n') AS marker
    FROM scrape_pages WHERE scraper = 'json'),
fields AS (
    SELECT *, [CASE WHEN regexp_full_match(value, '"\d+"|-?\d.*')
           THEN try_cast(trunc(trim(value, '"')::DOUBLE) AS BIGINT) END
               FOR value IN [if(json_exists(gauge, '$.percent'), gauge -> '$.percent', gauge -> '$.level')::VARCHAR,
                             (gauge -> '$.queue')::VARCHAR]] AS numbers
    FROM gauges),
levels AS (
    SELECT gym_name, run_at, greatest(try_cast(numbers[2] AS INT), 0) AS waiting,
           coalesce(CASE WHEN first_ok THEN numbers[1]
                         WHEN regexp_full_match(marker, '[+-]?(\d+\.?\d*|\.\d+)')
                              THEN try_cast(trunc(marker::DOUBLE) AS BIGINT)
                    END, 0) AS level
    FROM fields)
SELECT gym_name, run_at, if(waiting > 0, printf('%.1f', level + waiting / 10), level::VARCHAR) AS reading, waiting
FROM levels
