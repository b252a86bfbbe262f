-- The current log with its parsed time, null where malformed, and whether the reading is well-formed.
SELECT *,
       CASE WHEN regexp_full_match(obs_time, '\d{4}/\d\d/\d\d ([01]?\d|2[0-3]):[0-5]?\d') AND obs_time NOT LIKE '0000%'
            THEN try_strptime(obs_time, '%Y/%m/%d %H:%M') END AS ts,
       coalesce(regexp_full_match(occupancy, '-?\d+(\.\d+)?(/-?\d+(\.\d+)?)*'), false) AS well_formed
FROM occupancy_log
