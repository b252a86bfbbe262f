SELECT gym_name, lat, lon, (SELECT count(*) FROM gyms) AS n_gyms
FROM gyms
WHERE abs(lat) <= 90 AND abs(lon) <= 180
