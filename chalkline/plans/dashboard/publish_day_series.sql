-- uses: area_numbers, usable_log
SELECT row_id, area, gym_name, obs_date, time_of_day, number AS occupancy, url
FROM area_numbers LEFT JOIN gyms USING (gym_name)
WHERE obs_date >= (SELECT max(obs_date) - 30 FROM usable_log)
