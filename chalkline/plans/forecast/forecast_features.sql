-- uses: latest_reading_per_gym
WITH target AS (
    SELECT date_trunc('hour', max(ts))
           + to_minutes(CASE WHEN minute(max(ts)) <= 10 THEN 20 WHEN minute(max(ts)) <= 30 THEN 40
                ELSE 60 END) AS target_ts
    FROM latest_reading_per_gym),
vocabulary AS (SELECT coalesce(list(feature_name ORDER BY feature_no), []) AS names FROM feature_vocab)
SELECT gym_name, target_ts,
       [CASE WHEN name = 'weather_temp' THEN coalesce(weather_temp, 0)
             WHEN name = 'time' THEN round(hour(target_ts) + minute(target_ts) / 60, 2)
             WHEN name IN (gym_name, dayname(target_ts), weather_status) THEN 1
             ELSE 0 END FOR name IN names] AS features,
       [pair[1] FOR pair IN [['gym', gym_name], ['weekday', dayname(target_ts)], ['weather', weather_status]]
        IF NOT coalesce(list_contains(names, pair[2]), false)] AS unknown_kinds
FROM latest_reading_per_gym, target, vocabulary
