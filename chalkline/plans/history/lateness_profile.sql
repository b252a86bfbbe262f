-- uses: usable_log
WITH readings AS (
    SELECT gym_name, window_start,
           date_diff('minute', window_start, max(window_start) OVER (ORDER BY row_id)) AS needed
    FROM (SELECT *, time_bucket(INTERVAL 20 MINUTE, ts) AS window_start FROM usable_log)),
steps AS (SELECT needed AS lateness_minutes, count(*) AS n_rows FROM readings GROUP BY ALL),
windows AS (SELECT max(needed) AS needed FROM readings GROUP BY gym_name, window_start)
SELECT lateness_minutes, n_rows, n_late, n_late / (SELECT count(*) FROM readings) AS late_share, n_short_windows
FROM (SELECT *, (SELECT count(*) FROM readings WHERE needed > lateness_minutes) AS n_late,
             (SELECT count(*) FROM windows WHERE needed > lateness_minutes) AS n_short_windows
      FROM steps)
