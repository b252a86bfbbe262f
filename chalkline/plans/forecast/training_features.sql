-- uses: usable_log, build_feature_vocabulary
SELECT row_id, load AS label, coalesce(weather_temp, 0) AS weather_temp,
       round(hour(ts) + minute(ts) / 60, 2) AS decimal_hour,
       dayname(ts) AS weekday_name,
       [number::INT FOR number IN [gym.feature_no, day.feature_no, sky.feature_no] IF number IS NOT NULL] AS indicators,
       (SELECT count(*)::INT FROM build_feature_vocabulary) AS n_features
FROM usable_log
JOIN build_feature_vocabulary AS gym ON gym.kind = 'gym' AND gym.feature_name = gym_name
JOIN build_feature_vocabulary AS day ON day.kind = 'weekday' AND day.feature_name = dayname(ts)
LEFT JOIN build_feature_vocabulary AS sky ON sky.kind = 'weather' AND sky.feature_name = weather_status
