-- uses: timed_log
SELECT *,
       ts::DATE AS obs_date,
       (isodow(ts) - 1)::INT AS weekday,
       strftime(ts, '%H:%M') AS time_of_day,
       try_cast(split_part(occupancy, '/', 1) AS DOUBLE) AS load
FROM timed_log
WHERE ts IS NOT NULL AND well_formed
