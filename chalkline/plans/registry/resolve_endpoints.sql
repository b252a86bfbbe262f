SELECT gym_name, gyms.scraper, min(rule_id) AS rule_id, coalesce(arg_min(urls, rule_id), []) AS urls,
       count(rule_id) AS n_matches
FROM gyms LEFT JOIN endpoint_rules AS rules ON rules.scraper = gyms.scraper AND contains(gym_name, fragment)
WHERE gyms.scraper IN ('pointer', 'bar')
GROUP BY ALL
