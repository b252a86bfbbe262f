-- uses: timed_log, complete_reports
-- A wall-clock time is summer time if it can be read so, which picks the earlier of two instants.
WITH failed AS (
    SELECT row_id, gym_name, city,
           ts - to_hours(if(timezone('Europe/Berlin', timezone('UTC', ts - INTERVAL 2 HOUR)) = ts, 2, 1)) AS instant
    FROM timed_log LEFT JOIN gyms USING (gym_name)
    WHERE ts IS NOT NULL AND coalesce(weather_status, '') = '' AND coalesce(weather_temp, 0) = 0)
SELECT row_id, gym_name, report_id, coalesce(weather_temp, 0) AS weather_temp,
       coalesce(weather_status, '') AS weather_status
FROM failed ASOF LEFT JOIN complete_reports AS report ON failed.city = report.city AND instant >= reported_at
