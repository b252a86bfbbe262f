-- uses: hall_records, extract_hall_board
SELECT url, listed.hall, count(*) AS n_listed, count(*) FILTER (own.hall = listed.hall) AS n_taken,
       max(run_at) AS last_seen_at
FROM (SELECT DISTINCT gym_name, run_at, url, hall FROM hall_records) AS listed
JOIN extract_hall_board AS own USING (gym_name, run_at)
GROUP BY ALL
