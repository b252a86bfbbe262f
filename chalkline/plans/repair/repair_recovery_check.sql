-- uses: last_written_legacy
WITH anchors AS (FROM last_written_legacy WHERE is_anchor),
tests AS (
    SELECT own.gym_name, epoch(own.ts) AS t, own.occupancy AS actual, own.weather_status, count(*) AS n,
           count(*) FILTER (other.ts < own.ts) AS n_before, avg(other.occupancy) AS mean,
           list({t: epoch(other.ts), y: other.occupancy, status: other.weather_status} ORDER BY other.ts) AS others
    FROM anchors AS own JOIN anchors AS other
      ON own.gym_name = other.gym_name AND own.obs_date = other.obs_date AND own.ts != other.ts
    GROUP BY ALL),
paired AS (
    SELECT *, others[least(greatest(n_before, 1), n - 1)] AS p, others[least(greatest(n_before, 1), n - 1) + 1] AS q
    FROM tests),
errors AS (
    SELECT *, abs(if(n > 5, greatest(round_even((q.y - p.y) / (q.t - p.t) * (t - p.t) + p.y, 0), 0), mean) - actual)
           AS error
    FROM paired)
SELECT gym_name, count(*) AS n_tested, count(*) FILTER (10 * error < actual) AS n_within,
       count(*) FILTER (others[greatest(n_before, 1)].status = weather_status) AS n_status_equal, avg(error) AS mae
FROM errors
GROUP BY gym_name
