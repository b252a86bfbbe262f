-- uses: usable_log
WITH examples AS (
    SELECT row_id, load AS label, coalesce(weather_temp, 0) AS degrees, round(hour(ts) + minute(ts) / 60, 2) AS time,
           gym_name AS gym, dayname(ts) AS weekday, nullif(weather_status, '') AS weather,
           if(obs_date > max(obs_date) OVER () - 7, 'test', 'train') AS split
    FROM usable_log),
indicators AS (
    SELECT *, 1 + row_number() OVER (ORDER BY kind_no, category) AS no
    FROM (SELECT DISTINCT unnest([1, 2, 3]) AS kind_no, unnest([gym, weekday, weather]) AS category
          FROM examples WHERE split = 'train')
    WHERE category IS NOT NULL),
encoded AS (
    SELECT examples.*, [0, 1, g.no, d.no, w.no]::INT[] AS nos, [degrees, time, 1, 1, 1]::DOUBLE[] AS numbers,
           [place FOR place IN range(1, 6) IF nos[place] IS NOT NULL AND numbers[place] != 0] AS places,
           [if(g.no IS NULL, 'gym', NULL), if(d.no IS NULL, 'weekday', NULL),
            if(w.no IS NULL AND weather IS NOT NULL, 'weather', NULL)] AS kinds
    FROM examples
    LEFT JOIN indicators AS g ON g.kind_no = 1 AND g.category = gym
    LEFT JOIN indicators AS d ON d.kind_no = 2 AND d.category = weekday
    LEFT JOIN indicators AS w ON w.kind_no = 3 AND w.category = weather)
SELECT row_id, split, label, (SELECT 2 + count(*)::INT FROM indicators) AS n_features,
       list_select(nos, places) AS feature_nos, list_select(numbers, places) AS feature_values,
       [kind FOR kind IN kinds IF kind IS NOT NULL] AS unseen_kinds
FROM encoded
