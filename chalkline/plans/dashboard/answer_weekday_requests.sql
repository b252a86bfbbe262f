-- uses: publish_weekday_profile
WITH curves AS (
    SELECT gym_name, weekday, area, list(time_of_day ORDER BY time_of_day) AS times,
           list(mean_occupancy ORDER BY time_of_day) AS means
    FROM publish_weekday_profile GROUP BY ALL),
requests AS (
    SELECT DISTINCT request_id, gym_name,
           list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'],
                picked_weekday) - 1 AS weekday
    FROM view_requests)
SELECT request_id, coalesce(area, '') AS area,
       CASE WHEN weekday IS NULL THEN 'bad_weekday' WHEN times IS NULL THEN 'no_data' ELSE 'ok' END AS outcome,
       coalesce(times, []) AS times, coalesce(means, []) AS means
FROM requests LEFT JOIN curves USING (gym_name, weekday)
