-- uses: timed_legacy
SELECT row_id, CASE WHEN ts IS NULL THEN 'bad_time' WHEN on_grid THEN 'on_grid' ELSE 'off_grid' END AS sink, gym_name,
       ts
FROM timed_legacy
