-- uses: area_numbers
SELECT gym_name, area, weekday,
       row_number() OVER (PARTITION BY gym_name, area, weekday ORDER BY mean_occupancy, time_of_day)::INT AS rank_no,
       time_of_day, mean_occupancy, n_readings
FROM (SELECT gym_name, area, weekday, time_of_day, count(*) AS n_readings,
             round_even(sum(billionths) / (count(*) * 1e9), 0)::BIGINT AS mean_occupancy
      FROM area_numbers
      WHERE time_of_day BETWEEN '07:00' AND '23:00' AND minute(ts) % 20 = 0 AND regexp_matches(occupancy, '[1-9]')
      GROUP BY ALL)
QUALIFY rank_no <= 3
