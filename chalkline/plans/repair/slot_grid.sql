-- uses: legacy_grid, last_written_legacy
SELECT gym_name, ts, row_id IS NOT NULL AS logged
FROM legacy_grid LEFT JOIN last_written_legacy USING (gym_name, ts)
