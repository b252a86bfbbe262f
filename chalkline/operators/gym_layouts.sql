SELECT gym_name, min(rule_no) AS rule_no, coalesce(arg_min(area_names, rule_no), ['occupancy']) AS area_names
FROM (SELECT gym_name FROM occupancy_log UNION SELECT gym_name FROM gyms)
LEFT JOIN area_rules ON contains(gym_name, fragment)
GROUP BY gym_name
