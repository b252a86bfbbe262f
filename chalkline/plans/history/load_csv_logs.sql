WITH layouts AS (
    SELECT file_id, CASE line_text WHEN 'time,gym_name,occupancy,weather_temp,weather_status' THEN 5
                                   WHEN 'current_time,gym_name,occupancy,waiting,weather_temp,weather_status'
                                        THEN 6 END AS width
    FROM csv_lines WHERE line_no = 1),
split AS (
    SELECT file_id, line_no, width,
           CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))+') THEN
               [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] END AS fields
    FROM csv_lines LEFT JOIN layouts USING (file_id) WHERE line_no != 1),
named AS (
    SELECT *, CASE WHEN regexp_full_match(fields[1], '\d{4}/\d\d/\d\d ([01]?\d|2[0-3]):[0-5]?\d')
           AND fields[1] NOT LIKE '0000%'
                   THEN try_strptime(fields[1], '%Y/%m/%d %H:%M') END AS ts,
           CASE WHEN width = 6 THEN fields[4] END AS waiting
    FROM split),
judged AS (
    SELECT *, CASE WHEN width IS NULL THEN 'header'
                   WHEN len(fields) IS DISTINCT FROM width THEN 'fields'
                   WHEN ts IS NULL THEN 'time'
                   WHEN fields[2] IS NULL THEN 'gym'
                   WHEN NOT regexp_full_match(fields[3], '-?\d+(\.\d+)?(/-?\d+(\.\d+)?)*') THEN 'reading'
                   WHEN NOT regexp_full_match(waiting, '-?\d+(\.\d+)?')
                        OR NOT regexp_full_match(fields[-2], '-?\d+(\.\d+)?')
                        THEN 'number' END AS reject_reason
    FROM named)
SELECT file_id, line_no, ts, fields[2] AS gym_name, fields[3] AS occupancy, try_cast(waiting AS DOUBLE) AS waiting,
       try_cast(fields[-2] AS DOUBLE) AS weather_temp, fields[-1] AS weather_status, reject_reason
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT file_id, line_no, reject_reason FROM judged WHERE reject_reason IS NOT NULL
