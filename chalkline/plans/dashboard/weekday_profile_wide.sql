-- uses: publish_weekday_profile
PIVOT publish_weekday_profile
ON area IN ('occupancy', 'blocks', 'ropes', 'indoor', 'outdoor')
USING max(mean_occupancy)
GROUP BY gym_name, weekday, time_of_day
