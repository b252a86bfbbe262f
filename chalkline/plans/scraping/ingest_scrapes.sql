-- uses: dispatch_readings, attach_weather, snap_runs_to_slots
SELECT gym_name, run_at, obs_time, reading AS occupancy, weather_temp, weather_status
FROM dispatch_readings JOIN attach_weather USING (gym_name, run_at) JOIN snap_runs_to_slots USING (run_at)
WHERE outcome = 'ok' AND in_hours
