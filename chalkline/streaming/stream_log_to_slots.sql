-- uses: usable_log
-- The result when the whole log arrives in one batch, so that the last written row of each slot survives.
SELECT gym_name,
       date_trunc('hour', ts) + to_minutes(CASE WHEN minute(ts) <= 10 THEN 0 WHEN minute(ts) <= 30 THEN 20
            ELSE 40 END) AS slot,
       row_id, occupancy, weather_temp, weather_status
FROM usable_log
WHERE slot::TIME BETWEEN TIME '07:00' AND TIME '23:00' AND regexp_matches(occupancy, '[1-9]')
QUALIFY row_id = max(row_id) OVER (PARTITION BY gym_name, slot)
