-- uses: ingest_scrapes
SELECT gym_name, strptime(obs_time, '%Y/%m/%d %H:%M') AS slot, run_at, occupancy, weather_temp, weather_status
FROM ingest_scrapes
QUALIFY run_at = max(run_at) OVER (PARTITION BY gym_name, obs_time)
