WITH cells AS (
    SELECT 'occupancy_log' AS table_name,
           unnest(['row_id', 'obs_time', 'gym_name', 'occupancy', 'weather_temp', 'weather_status']) AS column_name,
           unnest([row_id::VARCHAR, obs_time, gym_name, occupancy, weather_temp::VARCHAR, weather_status]) AS cell
    FROM occupancy_log
    UNION ALL
    SELECT 'legacy_log',
           unnest(['row_id', 'obs_time', 'gym_name', 'weather_status', 'occupancy', 'waiting', 'weather_temp']),
           unnest([row_id::VARCHAR, obs_time, gym_name, weather_status]
                  || [if(isnan(number), NULL, number)::VARCHAR FOR number IN [occupancy, waiting, weather_temp]])
    FROM legacy_log),
log_columns AS (
    SELECT 'occupancy_log' AS table_name, column_name FROM (DESCRIBE occupancy_log)
    UNION ALL SELECT 'legacy_log', column_name FROM (DESCRIBE legacy_log))
SELECT table_name, column_name, count(cells.column_name) AS n_rows, count(cells.column_name) - count(cell) AS n_null,
       count(*) FILTER (cell = '') AS n_empty
FROM log_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
