-- uses: timed_legacy, legacy_grid, missing_slots, repair_series
WITH counts AS (
    SELECT gym_name, count(*) AS n_before,
           4 * count(*) - count(occupancy) - count(waiting) - count(weather_temp) - count(weather_status)
                AS nulls_before,
           count(*) - count(ts) AS n_bad_time, count(ts) - count(DISTINCT ts) AS n_repeats,
           (SELECT count(*) FROM missing_slots AS other WHERE other.gym_name = log.gym_name) AS n_missing,
           count(DISTINCT ts) FILTER (NOT on_grid) AS n_off_grid,
           (SELECT count(*) FROM legacy_grid AS other WHERE other.gym_name = log.gym_name) AS n_slots,
           (SELECT count(*) FROM repair_series AS other WHERE other.gym_name = log.gym_name) AS n_after
    FROM timed_legacy AS log GROUP BY gym_name)
SELECT * EXCLUDE (n_slots, n_after), n_slots - n_after AS n_unfilled, n_after, n_after - n_before AS n_inserted
FROM counts
