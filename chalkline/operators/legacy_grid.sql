-- uses: timed_legacy
SELECT gym_name, day + to_minutes(minute) AS ts
FROM (SELECT gym_name, unnest(generate_series(min(obs_date)::TIMESTAMP, max(obs_date)::TIMESTAMP, INTERVAL 1 DAY))
       AS day
      FROM timed_legacy GROUP BY gym_name),
     generate_series(440, 1420, 20) AS slots(minute)
