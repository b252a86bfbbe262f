-- uses: usable_log, stream_slot_means
-- The result when the whole log arrives in one batch, so that no row is late.
SELECT gym_name, window_start, n_readings AS n_rows, []::BIGINT[] AS late_row_ids, mean_load
FROM stream_slot_means
WHERE window_start + INTERVAL 40 MINUTE <= (SELECT max(ts) FROM usable_log)
