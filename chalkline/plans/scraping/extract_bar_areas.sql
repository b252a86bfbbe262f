-- uses: last_attempts
SELECT gym_name, run_at,
       if(bool_and(ok),
          string_agg(coalesce(nullif(regexp_extract(body, 'width: (\d+(\.\d+)?)%', 1), ''), '0'),
               '/' ORDER BY request_no),
          '0') AS reading,
       count(*)::INT AS n_areas
FROM last_attempts
WHERE scraper = 'bar'
GROUP BY gym_name, run_at
