-- uses: timed_log, ingest_scrapes, gym_layouts
WITH log AS (
    SELECT gym_name, ts, occupancy FROM timed_log
    UNION ALL SELECT gym_name, strptime(obs_time, '%Y/%m/%d %H:%M'), occupancy FROM ingest_scrapes),
usable AS (FROM log WHERE ts IS NOT NULL AND regexp_full_match(occupancy, '-?\d+(\.\d+)?(/-?\d+(\.\d+)?)*')),
numbers AS (
    SELECT gym_name, ts, unnest(area_names) AS area, unnest(string_split(occupancy, '/'))::DECIMAL(28, 9) AS number
    FROM usable JOIN gym_layouts USING (gym_name) WHERE len(area_names) = len(string_split(occupancy, '/'))),
written AS (
    SELECT 'log' AS table_name, gym_name, NULL::DOUBLE AS value FROM log
    UNION ALL
    SELECT 'day_series', gym_name, number::DOUBLE FROM numbers WHERE ts::DATE >= (SELECT max(ts)::DATE - 30 FROM usable)
    UNION ALL
    SELECT 'weekday_profile', gym_name, round_even(sum(number)::DOUBLE / count(*), 0)
    FROM numbers GROUP BY gym_name, isodow(ts), ts::TIME, area)
SELECT table_name, gym_name, count(*) AS n_rows, sum(value) AS total FROM written GROUP BY ALL
