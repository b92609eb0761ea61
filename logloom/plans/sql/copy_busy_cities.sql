-- Province-city counts above 11 with both names present.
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
SELECT provincename, cityname, count(*) AS cnt FROM geo WHERE provincename IS NOT NULL AND cityname IS NOT NULL GROUP BY ALL HAVING count(*) > 11
