-- Comma-separated keyword tokens with trailing empty tokens dropped; exact text.
WITH lists AS (
    SELECT CASE WHEN keywords = '' THEN [''] 
                WHEN regexp_replace(keywords, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(keywords, ',+$', ''), ',') END AS words
    FROM ad_events WHERE keywords IS NOT NULL
)
SELECT word, count(*) AS cnt FROM (SELECT unnest(words) AS word FROM lists) GROUP BY word
