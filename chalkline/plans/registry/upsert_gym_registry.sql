-- uses: load_gym_files
WITH changes AS (
    SELECT gym_name, url, city, scraper, lat, lon, doc_id
    FROM load_gym_files JOIN gym_files USING (doc_id)
    WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY gym_name ORDER BY submitted_at DESC, doc_id DESC) = 1)
SELECT *, if(gym_name IN (SELECT gym_name FROM gyms), 'updated', 'inserted') AS outcome FROM changes
UNION ALL
SELECT *, NULL, 'kept' FROM gyms ANTI JOIN changes USING (gym_name)
