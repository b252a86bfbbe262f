-- uses: usable_log
SELECT gym_name, obs_date, count(DISTINCT ts) AS n_times, min(time_of_day) AS first_time, max(time_of_day) AS last_time
FROM (SELECT gym_name, (SELECT max(obs_date) FROM usable_log) - back::INT AS obs_date
      FROM gyms, range(31) AS days(back))
LEFT JOIN usable_log USING (gym_name, obs_date)
WHERE obs_date IS NOT NULL
GROUP BY ALL
