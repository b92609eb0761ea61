-- Distinct non-empty user ids and their rows per app id.
SELECT appid, count(DISTINCT userid) AS users, count(*) AS events
FROM ad_events WHERE userid IS NOT NULL AND userid != '' GROUP BY appid
