-- uses: complete_reports
SELECT gym_name, run_at, scrape.city, report_id,
       coalesce(weather_temp, 0) AS weather_temp, coalesce(weather_status, '') AS weather_status
FROM (SELECT DISTINCT gym_name, run_at, city FROM page_captures LEFT JOIN gyms USING (gym_name)) AS scrape
ASOF LEFT JOIN complete_reports AS report ON scrape.city = report.city AND run_at >= reported_at
