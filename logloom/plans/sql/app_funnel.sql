-- The eleven funnel measures per app id and name over geolocated events.
WITH fields AS (
    SELECT string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM ip_rules
), rules AS (
    SELECT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
           f[7] AS province, f[8] AS city, f[10] AS isp
    FROM fields
    WHERE len(f) >= 10 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
), events AS (
    SELECT *,
           CASE WHEN regexp_full_match(ip, '[0-9]+(\.[0-9]+)*\.*')
                THEN list_reduce(list_transform(string_split(rtrim(ip, '.'), '.'), lambda x: TRY_CAST(x AS BIGINT)),
                                 lambda a, b: (a << 8) | b)
           END AS ip_long
    FROM ad_events
), geo AS (
    SELECT e.*, r.province AS provincename, r.city AS cityname, r.isp
    FROM events e LEFT JOIN rules r ON e.ip_long BETWEEN r.start_ip AND r.end_ip
)
SELECT appid, appname,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1) AS origin_request,
       count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2) AS valid_request,
       count(*) FILTER (WHERE requestmode = 1 AND processnode = 3) AS ad_request,
       count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND isbid = 1 AND adorderid != 0) AS bid_cnt,
       count(*) FILTER (WHERE iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1) AS bid_success_cnt,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1) AS ad_display_cnt,
       count(*) FILTER (WHERE requestmode = 3 AND processnode = 1) AS ad_click_cnt,
       count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1 AND isbilling = 1) AS medium_display_cnt,
       count(*) FILTER (WHERE requestmode = 3 AND iseffective = 1 AND isbilling = 1) AS medium_click_cnt,
       coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000 THEN winprice END), 0) / 1000 AS ad_consumption,
       coalesce(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND adplatformproviderid >= 100000 AND iswin = 1 AND adorderid > 20000 THEN adpayment END), 0) / 1000 AS ad_cost
FROM geo GROUP BY appid, appname
