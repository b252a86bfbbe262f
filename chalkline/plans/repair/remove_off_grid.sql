-- uses: timed_legacy
SELECT row_id, gym_name, ts, occupancy, waiting, weather_temp, weather_status
FROM timed_legacy
WHERE minute(ts) = 0 AND hour(ts) >= 8
