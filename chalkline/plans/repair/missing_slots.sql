-- uses: legacy_grid, timed_legacy
SELECT gym_name, ts, count(*) OVER (PARTITION BY gym_name) AS gym_missing
FROM legacy_grid ANTI JOIN timed_legacy USING (gym_name, ts)
