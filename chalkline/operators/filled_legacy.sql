-- uses: legacy_estimates, last_written_legacy
-- Anchors as they are, and estimates wherever nothing was measured.
SELECT gym_name, ts, occupancy, waiting, weather_temp, weather_status FROM last_written_legacy WHERE is_anchor
UNION ALL
SELECT gym_name, ts, occupancy, waiting, weather_temp, weather_status
FROM legacy_estimates ANTI JOIN (FROM last_written_legacy WHERE occupancy IS NOT NULL) USING (gym_name, ts)
