WITH spellings AS (
    SELECT gym_name, lower(strip_accents(regexp_replace(gym_name, '[\s\p{Z}]+', '', 'g'))) AS loosely
    FROM (SELECT gym_name FROM gyms UNION SELECT gym_name FROM occupancy_log)),
candidates AS (SELECT loosely, gym_name AS candidate FROM spellings SEMI JOIN gyms USING (gym_name))
SELECT gym_name, n_rows, min(candidate) AS likely_gym, count(candidate) AS n_candidates
FROM (SELECT gym_name, count(*) AS n_rows FROM occupancy_log ANTI JOIN gyms USING (gym_name) GROUP BY gym_name)
JOIN spellings USING (gym_name)
LEFT JOIN candidates USING (loosely)
GROUP BY ALL
