-- uses: last_written_legacy
-- What the day's anchors give at every fifth minute and at every logged time.
WITH days AS (
    SELECT gym_name, obs_date, count(*) AS n,
           avg(occupancy) AS mean_occupancy, avg(waiting) AS mean_waiting, avg(weather_temp) AS mean_temp,
           list({t: epoch(ts), o: occupancy, w: waiting, c: weather_temp, s: weather_status} ORDER BY ts) AS anchors
    FROM last_written_legacy WHERE is_anchor GROUP BY ALL),
times AS (
    SELECT gym_name, obs_date, obs_date + to_minutes(minute) AS ts FROM days, range(0, 1440, 5) AS minutes(minute)
    UNION SELECT gym_name, obs_date, ts FROM last_written_legacy),
placed AS (
    SELECT *, epoch(ts) AS t, len(list_filter(anchors, lambda a: a.t < epoch(ts))) AS n_before
    FROM times JOIN days USING (gym_name, obs_date)),
paired AS (
    SELECT *, anchors[least(greatest(n_before, 1), n - 1)] AS p, anchors[least(greatest(n_before, 1), n - 1) + 1] AS q
    FROM placed)
SELECT gym_name, ts, n,
       if(n > 5, greatest(round_even((q.o - p.o) / (q.t - p.t) * (t - p.t) + p.o, 0), 0) + 0.0,
            mean_occupancy) AS occupancy,
       if(n > 5, greatest(round_even((q.w - p.w) / (q.t - p.t) * (t - p.t) + p.w, 0), 0) + 0.0,
            mean_waiting) AS waiting,
       if(n > 5, round_even((q.c - p.c) / (q.t - p.t) * (t - p.t) + p.c, 0) + 0.0, mean_temp) AS weather_temp,
       anchors[greatest(n_before, 1)].s AS weather_status
FROM paired
