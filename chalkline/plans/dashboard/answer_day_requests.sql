-- uses: area_numbers
WITH curves AS (
    SELECT gym_name, obs_date, area, list(time_of_day ORDER BY ts) AS times, list(number ORDER BY ts) AS occupancies
    FROM area_numbers WHERE last_written GROUP BY ALL),
requests AS (
    SELECT DISTINCT *,
           CASE WHEN gym_name IS NULL OR gym_name NOT IN (SELECT gym_name FROM gyms) THEN 'unknown_gym'
                WHEN picked_date IS NULL OR requested_at::DATE - picked_date NOT BETWEEN 0 AND 30
                     THEN 'bad_date' END AS refusal
    FROM view_requests)
SELECT request_id, coalesce(area, '') AS area, coalesce(refusal, if(times IS NULL, 'no_data', 'ok')) AS outcome,
       coalesce(times, []) AS times, coalesce(occupancies, []) AS occupancies
FROM requests LEFT JOIN curves ON curves.gym_name = if(refusal IS NULL, requests.gym_name, NULL)
       AND obs_date = picked_date
