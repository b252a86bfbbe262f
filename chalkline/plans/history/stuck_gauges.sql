-- uses: usable_log
WITH marked AS (
    SELECT *, occupancy != lag(occupancy) OVER day OR ts - lag(ts) OVER day > INTERVAL 20 MINUTES AS starts_anew
    FROM (FROM usable_log QUALIFY row_id = max(row_id) OVER (PARTITION BY gym_name, ts))
    WINDOW day AS (PARTITION BY gym_name, obs_date ORDER BY ts))
SELECT gym_name, min(ts) AS first_ts, max(ts) AS last_ts, occupancy, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY gym_name, obs_date ORDER BY ts) AS stretch FROM marked)
WHERE regexp_matches(occupancy, '[1-9]')
GROUP BY gym_name, obs_date, occupancy, stretch
HAVING count(*) >= 4
