-- uses: usable_log, gym_layouts
SELECT gym_name, len(string_split(occupancy, '/'))::INT AS n_found, rule_no, len(area_names)::INT AS n_expected,
       count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM usable_log JOIN gym_layouts USING (gym_name)
WHERE n_found != n_expected
GROUP BY ALL
