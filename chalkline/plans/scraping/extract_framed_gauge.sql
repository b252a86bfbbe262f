-- uses: framed_offsets
SELECT gym_name, run_at, frame_url, try_cast(reading AS INT) AS occupancy FROM framed_offsets
