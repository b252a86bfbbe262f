-- uses: timed_log
SELECT row_id, gym_name, ts, if(ts::TIME >= TIME '23:20', ts::DATE, ts::DATE - 1) AS night_of, occupancy
FROM timed_log
WHERE ts::TIME >= TIME '23:20' OR ts::TIME <= TIME '06:40'
