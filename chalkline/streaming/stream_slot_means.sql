-- uses: usable_log
SELECT gym_name, time_bucket(INTERVAL 20 MINUTE, ts) AS window_start, count(*) AS n_readings, avg(load) AS mean_load
FROM usable_log
GROUP BY ALL
