-- uses: scrape_pages
-- The start tags of each first page, in order, with their attributes as a list of names and values.
WITH tokens AS (
    SELECT gym_name, run_at,
           regexp_extract_all(body, '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script|$)|<style\b.*?(?:</style|$)'
               || '|<title\b.*?(?:</title|$)|<textarea\b.*?(?:</textarea|$)'
               || '|<[a-z](?:=\s*"[^"]*"?|=\s*''[^'']*''?|[^>])*(?:>|$)') AS tags
    FROM scrape_pages WHERE scraper IN ('pointer', 'frame'))
SELECT gym_name, run_at, place, lower(regexp_extract(tag, '^<([^\s/>]+)', 1)) AS element,
       [{name: lower(regexp_extract(pair, '^[^\s=]+')),
         value: regexp_replace(regexp_extract(pair, '(?s)=\s*(.*)', 1), '(?s)^["''](.*).$', '\1')}
        FOR pair IN regexp_extract_all(tag, '[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?')[2:]] AS attributes
FROM (SELECT gym_name, run_at, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM tokens)
WHERE tag LIKE '%>'
