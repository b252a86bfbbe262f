-- uses: usable_log
SELECT gym_name, weekday, count(*) AS n_days,
       list_sort(list(opened))[(count(*) + 1) // 2] AS opens, list_sort(list(closed))[count(*) // 2 + 1] AS closes
FROM (SELECT gym_name, weekday, obs_date, min(time_of_day) AS opened, max(time_of_day) AS closed
      FROM usable_log
      WHERE obs_date < (SELECT max(obs_date) FROM usable_log) AND regexp_matches(occupancy, '[1-9]')
            AND time_of_day BETWEEN '07:00' AND '23:00' AND minute(ts) % 20 = 0
      GROUP BY ALL)
GROUP BY gym_name, weekday
