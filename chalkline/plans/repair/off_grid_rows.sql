-- uses: timed_legacy
SELECT row_id, gym_name, ts,
       if(ts::TIME BETWEEN TIME '07:20' AND TIME '23:40', 'between_slots', 'outside_window') AS reason,
       (minute(ts) % 20)::INT AS minutes_late, count(*) OVER (PARTITION BY gym_name) AS gym_off_grid
FROM timed_legacy
WHERE NOT on_grid
