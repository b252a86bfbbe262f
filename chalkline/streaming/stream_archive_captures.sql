-- The result when no capture comes too late.
SELECT DISTINCT *, fetched_at::DATE AS fetch_date
FROM page_captures
