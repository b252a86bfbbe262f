-- uses: last_written_legacy, legacy_estimates
SELECT gym_name, ts, occupancy, waiting, weather_temp, weather_status, 'kept' AS fill_kind
FROM last_written_legacy WHERE occupancy IS NOT NULL
UNION ALL
SELECT gym_name, ts, occupancy, waiting, weather_temp, weather_status,
       CASE WHEN n > 5 THEN 'line' WHEN n > 0 THEN 'mean' ELSE 'empty' END
FROM (SELECT gym_name, ts FROM last_written_legacy WHERE occupancy IS NULL)
LEFT JOIN legacy_estimates USING (gym_name, ts)
