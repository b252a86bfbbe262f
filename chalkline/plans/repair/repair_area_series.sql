-- uses: area_numbers
WITH days AS (
    SELECT gym_name, area, obs_date, count(*) AS n, avg(number) AS mean,
           list(epoch(ts) ORDER BY ts) AS times, list(number ORDER BY ts) AS numbers
    FROM area_numbers WHERE last_written GROUP BY ALL),
slots AS (SELECT *, obs_date + to_minutes(minute) AS ts, epoch(ts) AS t
     FROM days, generate_series(420, 1380, 20) AS m(minute)),
placed AS (
    SELECT *, numbers[list_position(times, t)] AS measured,
           least(greatest(len(list_filter(times, lambda other: other < t)), 1), n - 1) AS i
    FROM slots)
SELECT gym_name, area, ts,
       CASE WHEN measured IS NOT NULL THEN measured
            WHEN n <= 5 THEN mean
            ELSE greatest(round_even((numbers[i + 1] - numbers[i]) / (times[i + 1] - times[i]) * (t - times[i]) + numbers[i], 0), 0) + 0.0
       END AS occupancy,
       measured IS NULL AS filled
FROM placed
