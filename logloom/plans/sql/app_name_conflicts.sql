-- App ids with two or more exact names, the names sorted by code point.
SELECT appid, list_sort(list(DISTINCT appname)) AS names, count(*) AS events
FROM ad_events WHERE appid IS NOT NULL AND appname IS NOT NULL
GROUP BY appid HAVING count(DISTINCT appname) >= 2
