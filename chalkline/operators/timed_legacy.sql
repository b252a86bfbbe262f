-- The older log with its parsed time, null where malformed, and NaN as null.
SELECT *, ts::DATE AS obs_date, ts::TIME BETWEEN TIME '07:20' AND TIME '23:40' AND minute(ts) % 20 = 0 AS on_grid
FROM (
    SELECT row_id, gym_name,
           CASE WHEN regexp_full_match(obs_time, '\d{4}/\d\d/\d\d ([01]?\d|2[0-3]):[0-5]?\d')
                AND obs_time NOT LIKE '0000%'
                THEN try_strptime(obs_time, '%Y/%m/%d %H:%M') END AS ts,
           if(isnan(occupancy), NULL, occupancy) AS occupancy,
           if(isnan(waiting), NULL, waiting) AS waiting,
           if(isnan(weather_temp), NULL, weather_temp) AS weather_temp,
           weather_status
    FROM legacy_log)
