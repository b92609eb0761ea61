-- Spend per app and local day with the running total over the app's days.
WITH timed AS (SELECT *, CAST(CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                THEN try_strptime(substr(requestdate, 1, 19), '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(requestdate, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(requestdate, '%Y/%m/%d %H:%M:%S') END AS DATE) AS day FROM ad_events),
daily AS (SELECT appid, day, coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000 THEN winprice END), 0) / 1000 AS spend FROM timed WHERE day IS NOT NULL GROUP BY ALL)
SELECT appid, day, spend, sum(spend) OVER (PARTITION BY appid ORDER BY day) AS spend_to_date FROM daily
