-- uses: filled_legacy
SELECT gym_name, strftime(ts, '%Y/%m/%d %H:%M') AS obs_time, occupancy, waiting, weather_temp, weather_status
FROM filled_legacy
WHERE ts::TIME BETWEEN TIME '07:20' AND TIME '23:40' AND minute(ts) % 20 = 0
