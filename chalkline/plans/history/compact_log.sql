-- uses: timed_log
SELECT row_id, ts::DATE AS obs_date, obs_time, gym_name, occupancy, weather_temp, weather_status
FROM timed_log
