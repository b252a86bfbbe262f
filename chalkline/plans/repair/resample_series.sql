-- uses: filled_legacy, timed_legacy
SELECT filled_legacy.*
FROM filled_legacy JOIN (SELECT gym_name, min(obs_date)::TIMESTAMP AS origin FROM timed_legacy
      GROUP BY gym_name) USING (gym_name)
WHERE ts::TIME BETWEEN TIME '08:00' AND TIME '22:00' AND date_diff('minute', origin, ts) % 25 = 0
