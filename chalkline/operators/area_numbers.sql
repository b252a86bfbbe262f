-- uses: usable_log, gym_layouts
-- One row per usable reading and area. Means are taken over billionths, which are whole and add up exactly.
SELECT *, number_text::DOUBLE AS number, (number_text::DECIMAL(28, 9) * 1000000000)::HUGEINT AS billionths
FROM (
    SELECT * EXCLUDE (area_names), unnest(area_names) AS area, unnest(string_split(occupancy, '/')) AS number_text
    FROM (SELECT *, row_id = max(row_id) OVER (PARTITION BY gym_name, ts) AS last_written FROM usable_log)
    JOIN gym_layouts USING (gym_name)
    WHERE len(area_names) = len(string_split(occupancy, '/')))
