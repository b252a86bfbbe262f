-- uses: legacy_grid, last_written_legacy
SELECT gym_name, ts, row_id, occupancy, waiting, weather_temp, weather_status
FROM last_written_legacy FULL JOIN legacy_grid USING (gym_name, ts)
