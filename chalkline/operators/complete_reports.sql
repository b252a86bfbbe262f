SELECT city, reported_at, report_id, try_cast(round_even(temp_c, 0) AS INT) AS weather_temp, sky AS weather_status
FROM weather_reports
WHERE weather_temp IS NOT NULL AND sky IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, reported_at ORDER BY report_id DESC) = 1
