-- Requests, displays, clicks and spend per app and local request hour (NULL without a time).
WITH timed AS (SELECT *, CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN try_strptime(substr(requestdate, 1, 19), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(requestdate, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(requestdate, '%Y/%m/%d %H:%M:%S') END AS ts FROM ad_events)
SELECT appid, strftime(ts, '%Y-%m-%d %H') AS hour,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS requests,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS displays,
       count(*) FILTER (WHERE requestmode = 3 AND processnode = 1) AS clicks,
       coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000 THEN winprice END), 0) / 1000 AS spend
FROM timed GROUP BY ALL
