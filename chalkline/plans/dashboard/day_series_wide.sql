-- uses: publish_day_series
PIVOT publish_day_series
ON area IN ('occupancy', 'blocks', 'ropes', 'indoor', 'outdoor')
USING max(occupancy)
GROUP BY row_id, gym_name, obs_date, time_of_day
