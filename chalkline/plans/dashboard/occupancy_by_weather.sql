-- uses: usable_log
SELECT weather_status, (floor(weather_temp / 5) * 5)::INT AS temp_band, count(*) AS n_readings,
       avg(load) AS mean_load, avg(usual) AS mean_usual
FROM (SELECT *, avg(load) OVER (PARTITION BY gym_name, weekday, hour(ts)) AS usual FROM usable_log)
WHERE weather_temp IS NOT NULL AND weather_status != ''
GROUP BY ALL
