-- uses: timed_log
SELECT row_id, gym_name, ts, CASE WHEN well_formed THEN string_split(occupancy, '/')::DOUBLE[] END AS readings,
       weather_temp, nullif(weather_status, '') AS weather_status,
       CASE WHEN ts IS NULL THEN 'bad_time'
            WHEN NOT well_formed THEN 'bad_reading'
            WHEN row_id < max(row_id) OVER (PARTITION BY gym_name, ts, well_formed) THEN 'superseded'
            ELSE 'ok' END AS verdict
FROM timed_log
