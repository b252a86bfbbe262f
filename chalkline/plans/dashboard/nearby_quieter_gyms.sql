-- uses: latest_reading_per_gym, gym_map_points
WITH places AS (
    SELECT gym_name, lat, lon, split_part(occupancy, '/', 1)::DOUBLE AS load
    FROM latest_reading_per_gym JOIN gym_map_points USING (gym_name)
    WHERE age_minutes <= 60 AND regexp_matches(occupancy, '[1-9]')),
pairs AS (
    SELECT own.gym_name, other.gym_name AS other_gym, own.load AS own_load, other.load AS other_load,
           2 * 6371 * asin(sqrt(least(1, sin(radians(other.lat - own.lat) / 2) ^ 2 + cos(radians(own.lat))
               * cos(radians(other.lat)) * sin(radians(other.lon - own.lon) / 2) ^ 2))) AS distance_km
    FROM places own JOIN places other ON other.load < own.load)
SELECT gym_name, row_number() OVER (PARTITION BY gym_name ORDER BY distance_km, other_gym)::INT AS rank_no,
       other_gym, distance_km, own_load, other_load
FROM pairs
WHERE distance_km <= 25
QUALIFY rank_no <= 3
