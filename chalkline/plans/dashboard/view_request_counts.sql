SELECT visit_date, widget, choice, count(DISTINCT request_id) AS n_requests
FROM (SELECT request_id, requested_at::DATE AS visit_date, unnest(['page', 'gym', 'date', 'weekday']) AS widget,
             unnest(['all', gym_name, strftime(picked_date, '%Y-%m-%d'), picked_weekday]) AS choice
      FROM view_requests)
WHERE choice IS NOT NULL
GROUP BY ALL
