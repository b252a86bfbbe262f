SELECT run_at,
       timezone('Europe/Berlin', timezone('UTC', run_at)) AS local_ts,
       date_trunc('hour', local_ts)
           + to_minutes(CASE WHEN minute(local_ts) <= 10 THEN 0 WHEN minute(local_ts) <= 30 THEN 20
                ELSE 40 END) AS slot,
       strftime(slot, '%Y/%m/%d %H:%M') AS obs_time,
       slot::TIME BETWEEN TIME '07:00' AND TIME '23:00' AS in_hours,
       n_gyms
FROM (SELECT run_at, count(DISTINCT gym_name) AS n_gyms FROM page_captures GROUP BY run_at)
