-- uses: timed_legacy
SELECT gym_name, (isodow(ts) - 1)::INT AS weekday, strftime(ts, '%H:%M') AS time_of_day, metric,
       count(value) AS n_values, round_even(avg(value), 0)::BIGINT AS mean_value
FROM (SELECT gym_name, ts, unnest(['occupancy', 'waiting', 'weather_temp']) AS metric,
             unnest([occupancy, waiting, weather_temp]) AS value
      FROM timed_legacy WHERE ts IS NOT NULL)
GROUP BY ALL
