"""Explicit schemas for the input tables.

Schemas are never inferred: a log whose readings happen to be plain numbers must load
with the same types as one that holds composite readings such as ``40/31``.
"""

SCHEMAS = {
    "occupancy_log": (
        "row_id bigint, obs_time string, gym_name string, occupancy string, weather_temp int, weather_status string"
    ),
    "legacy_log": (
        "row_id bigint, obs_time string, gym_name string, occupancy double, waiting double, "
        "weather_temp double, weather_status string"
    ),
    "page_captures": (
        "capture_id bigint, gym_name string, run_at timestamp_ntz, request_no int, url string, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "weather_reports": "report_id bigint, city string, reported_at timestamp_ntz, temp_c double, sky string",
    "gyms": "gym_name string, url string, city string, scraper string, lat double, lon double",
    "gym_files": "doc_id bigint, submitted_at timestamp_ntz, doc string",
    "csv_lines": "file_id bigint, line_no int, line_text string",
    "endpoint_rules": "rule_id bigint, scraper string, fragment string, urls array<string>",
    "view_requests": (
        "request_id bigint, requested_at timestamp_ntz, gym_name string, picked_date date, picked_weekday string"
    ),
    "area_rules": "rule_no bigint, fragment string, area_names array<string>",
    "feature_vocab": "feature_no bigint, feature_name string",
}
