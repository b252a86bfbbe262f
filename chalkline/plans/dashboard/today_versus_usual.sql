-- uses: area_numbers, usable_log
WITH dated AS (SELECT *, (SELECT max(obs_date) FROM usable_log) AS today FROM area_numbers),
latest AS (
    SELECT gym_name, area, time_of_day, arg_max(number, row_id) AS occupancy FROM dated WHERE obs_date = today
    GROUP BY ALL),
earlier AS (
    SELECT gym_name, area, time_of_day, count(*) AS n,
           round_even(sum(billionths) / (count(*) * 1e9), 0)::BIGINT AS usual
    FROM dated WHERE obs_date < today AND isodow(obs_date) = isodow(today) GROUP BY ALL)
SELECT gym_name, area, time_of_day, occupancy, coalesce(n, 0) AS n_earlier, usual, occupancy - usual AS difference
FROM latest LEFT JOIN earlier USING (gym_name, area, time_of_day)
