-- uses: usable_log
SELECT gym_name, row_id, ts, occupancy, weather_temp, weather_status,
       date_diff('minute', ts, max(ts) OVER ()) AS age_minutes
FROM usable_log
QUALIFY row_number() OVER (PARTITION BY gym_name ORDER BY ts DESC, row_id DESC) = 1
