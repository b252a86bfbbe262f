-- uses: area_numbers
SELECT gym_name, weekday, time_of_day, area, count(*) AS n_readings,
       round_even(sum(billionths) / (count(*) * 1e9), 0)::BIGINT AS mean_occupancy
FROM area_numbers
GROUP BY ALL
