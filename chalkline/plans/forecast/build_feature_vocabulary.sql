-- uses: usable_log, log_categories
SELECT unnest([0, 1])::BIGINT AS feature_no, 'number' AS kind, unnest(['weather_temp', 'time']) AS feature_name,
       (SELECT count(*) FROM usable_log) AS n_rows
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY list_position(['gym', 'weekday', 'weather'], kind), category), kind, category,
       n_rows
FROM log_categories
