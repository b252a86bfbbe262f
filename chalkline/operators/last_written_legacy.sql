-- uses: timed_legacy
SELECT *,
       occupancy IS NOT NULL AND waiting IS NOT NULL AND weather_temp IS NOT NULL
            AND weather_status IS NOT NULL AS is_anchor
FROM timed_legacy
WHERE ts IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY gym_name, ts)
