-- uses: pointer_offsets
SELECT gym_name, run_at, try_cast(reading AS INT) AS occupancy FROM pointer_offsets
