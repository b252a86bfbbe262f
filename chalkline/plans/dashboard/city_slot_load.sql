-- uses: usable_log
SELECT city, ts, count(*) AS n_gyms, avg(load) AS mean_load, min(load) AS min_load,
       first(gym_name ORDER BY load, gym_name) AS quietest_gym
FROM (SELECT gym_name, ts, arg_max(load, row_id) AS load FROM usable_log GROUP BY ALL) JOIN gyms USING (gym_name)
WHERE city IS NOT NULL
GROUP BY ALL
