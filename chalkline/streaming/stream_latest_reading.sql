-- uses: usable_log
SELECT gym_name, row_id, ts, occupancy, weather_temp, weather_status,
       count(*) OVER (PARTITION BY gym_name) AS n_readings
FROM usable_log
QUALIFY row_number() OVER (PARTITION BY gym_name ORDER BY ts DESC, row_id DESC) = 1
