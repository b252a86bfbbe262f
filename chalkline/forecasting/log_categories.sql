-- uses: usable_log
SELECT kind, category, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT ts, unnest(['gym', 'weekday', 'weather']) AS kind,
             unnest([gym_name, dayname(ts), nullif(weather_status, '')]) AS category
      FROM usable_log)
WHERE category IS NOT NULL
GROUP BY ALL
