-- uses: usable_log
WITH covered AS (
    SELECT DISTINCT gym_name, ts FROM usable_log WHERE time_of_day BETWEEN '07:00' AND '23:00' AND minute(ts) % 20 = 0),
missing AS (
    SELECT gym_name, ts AS resumed_at, unnest(range(previous + INTERVAL 20 MINUTE, ts, INTERVAL 20 MINUTE)) AS slot
    FROM (SELECT *, lag(ts) OVER (PARTITION BY gym_name ORDER BY ts) AS previous FROM covered)),
days AS (
    SELECT gym_name, resumed_at, slot::DATE AS day, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS n
    FROM missing WHERE slot::TIME BETWEEN TIME '07:00' AND TIME '23:00' GROUP BY ALL)
SELECT gym_name, min(first_slot) AS first_missing, max(last_slot) AS last_missing, sum(n)::BIGINT AS n_slots,
       count(*) FILTER (n = 49) AS n_whole_days
FROM days
GROUP BY gym_name, resumed_at
