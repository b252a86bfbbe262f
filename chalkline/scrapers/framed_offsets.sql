-- uses: scrape_pages, page_elements, last_attempts
-- Of the character entities, this decodes those that stand for an ampersand.
WITH frames AS (
    SELECT gym_name, run_at,
           regexp_replace([a.value FOR a IN attributes IF a.name = 'src'][1], '&(amp|#38|#x26);', '&', 'g') AS link
    FROM page_elements WHERE element = 'iframe'
    QUALIFY place = min(place) OVER (PARTITION BY gym_name, run_at)),
parts AS (
    SELECT gym_name, run_at, link,
           [regexp_extract(address, '^([a-zA-Z][a-zA-Z0-9+.-]*:|)(//[^/?#]*|)([^?#]*)(\?[^#]*|)(#.*|)',
                           ['scheme', 'site', 'path', 'query', 'fragment']) FOR address IN [url, link]] AS pair,
           pair[1] AS b, pair[2] AS l
    FROM scrape_pages LEFT JOIN frames USING (gym_name, run_at) WHERE scraper = 'frame'),
merged AS (
    SELECT *, l.scheme || l.site != '' AS absolute,
           CASE WHEN absolute OR l.path LIKE '/%' THEN l.path
                WHEN l.path = '' THEN b.path
                ELSE coalesce(nullif(regexp_extract(b.path, '^.*/'), ''), '/') || l.path END AS path
    FROM parts),
resolved AS (
    SELECT gym_name, run_at,
           if(l.scheme = '', b.scheme, l.scheme) || if(absolute, l.site, b.site)
           || list_reduce(string_split(regexp_replace(path, '(/\.\.?)$', '\1/'), '/'), lambda kept, segment:
                  CASE segment WHEN '.' THEN kept WHEN '..' THEN regexp_replace(kept, '/[^/]*$', '')
                       ELSE kept || '/' || segment END)
           || if(NOT absolute AND l.path || l.query = '', b.query, l.query) || l.fragment AS frame_url
    FROM merged)
SELECT resolved.*,
       coalesce(nullif(regexp_extract(arg_max_null(body, capture_id), 'left: 0*(\d+)%', 1), ''), '0') AS reading
FROM resolved
LEFT JOIN last_attempts AS page
  ON page.gym_name = resolved.gym_name AND page.run_at = resolved.run_at AND request_no > 1 AND page.url = frame_url
GROUP BY ALL
