-- uses: unregistered_names
SELECT new_name AS gym_name, new_name IN (SELECT gym_name FROM gyms) AS registered, count(*) AS n_rows,
       count(old_name) AS n_renamed,
       coalesce(list_sort(list(DISTINCT old_name) FILTER (old_name IS NOT NULL)), []) AS old_names
FROM (SELECT coalesce(likely_gym, log.gym_name) AS new_name, moved.gym_name AS old_name
      FROM occupancy_log AS log
      LEFT JOIN unregistered_names AS moved ON moved.gym_name = log.gym_name AND n_candidates = 1)
GROUP BY new_name
