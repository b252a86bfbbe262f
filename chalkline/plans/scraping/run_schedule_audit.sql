WITH scrapes AS (
    SELECT gym_name, run_at, max(fetched_at) > run_at + INTERVAL 9 MINUTE AS overtime,
           CASE WHEN hour(run_at) BETWEEN 5 AND 21 THEN time_bucket(INTERVAL 20 MINUTE, run_at) END AS due_at
    FROM page_captures GROUP BY gym_name, run_at)
SELECT gym_name, run_at::DATE AS run_date, count(*) AS n_scrapes, 51 - count(DISTINCT due_at) AS n_missed,
       count(DISTINCT due_at) FILTER (n_alike > 1) AS n_doubled, count(*) - count(due_at) AS n_unscheduled,
       count(*) FILTER (overtime) AS n_overtime
FROM (SELECT *, count(*) OVER (PARTITION BY gym_name, due_at) AS n_alike FROM scrapes)
GROUP BY ALL
