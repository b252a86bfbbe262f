-- uses: timed_log
SELECT gym_name, ts, count(*) AS n_rows, count(DISTINCT (occupancy, weather_temp, weather_status)) AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM timed_log
WHERE ts IS NOT NULL
GROUP BY gym_name, ts
HAVING count(*) > 1
