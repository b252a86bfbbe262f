SELECT gym_name, count(*) AS n_before,
       count(*) FILTER (regexp_full_match(occupancy, '-?0+(\.0+)?(/-?0+(\.0+)?)*')) AS n_deleted,
       count(*) FILTER (occupancy IN ('0', '0/0')) AS n_plain,
       n_before - n_deleted AS n_after
FROM occupancy_log
GROUP BY gym_name
