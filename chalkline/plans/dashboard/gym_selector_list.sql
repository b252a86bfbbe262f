SELECT logged.gym_name, row_number() OVER (ORDER BY logged.gym_name) AS list_no,
       gyms.gym_name IS NOT NULL AS registered, url
FROM (SELECT DISTINCT gym_name FROM occupancy_log) AS logged LEFT JOIN gyms ON gyms.gym_name = logged.gym_name
