-- uses: timed_log
SELECT row_number() OVER (ORDER BY ts DESC, gym_name, row_id DESC) AS line_no,
       array_to_string(
           [if(regexp_matches(field, '[,"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
            FOR field IN [strftime(ts, '%Y/%m/%d %H:%M'), gym_name, occupancy, weather_temp::VARCHAR, weather_status]],
           ',') AS line_text
FROM timed_log
WHERE ts IS NOT NULL
