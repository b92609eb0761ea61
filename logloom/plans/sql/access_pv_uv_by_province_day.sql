-- Page views and distinct visitor IPs per day and rule province.
WITH msgs AS (
    SELECT topic, "partition", "offset", first(value) AS value FROM access_messages GROUP BY ALL
), tok AS (
    SELECT *, CASE WHEN value = '' THEN ['']
                   WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
    FROM msgs WHERE value IS NOT NULL
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(t[4] || ' ' || t[5],
                        '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
                   THEN try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]') END AS ts
    FROM tok
), local AS (
    SELECT *, strftime(make_timestamp(epoch_us(ts) + CAST(28800000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS time FROM parsed
),
rule_fields AS (
    SELECT string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM ip_rules
), rules AS (
    SELECT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
           f[7] AS province, f[8] AS city, f[10] AS isp
    FROM rule_fields
    WHERE len(f) >= 10 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
),
records AS (
SELECT topic, "partition", "offset", replace(t[7], '"', '') AS url, t[10] AS traffic,
       replace(coalesce(t[11], ''), '"', '') AS referer, t[1] AS ip, time,
       replace(substr(time, 1, 10), '-', '') AS day
FROM local
WHERE len(t) >= 10 AND t[1] != '' AND time IS NOT NULL
), geo AS (
    SELECT r.*, x.start_ip, x.end_ip, x.province, x.city, x.isp
    FROM (SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]+(\.[0-9]+)*\.*')
                THEN list_reduce(list_transform(string_split(rtrim(ip, '.'), '.'), lambda x: TRY_CAST(x AS BIGINT)),
                                 lambda a, b: (a << 8) | b) END AS ip_long FROM records) r JOIN rules x ON r.ip_long BETWEEN x.start_ip AND x.end_ip
)
SELECT day, province, count(*) AS pv, count(DISTINCT ip) AS uv FROM geo GROUP BY ALL
