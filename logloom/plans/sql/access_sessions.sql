-- Sessions per ip: a visit more than 30 minutes after the previous one starts a new session.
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
records AS (
SELECT topic, "partition", "offset", replace(t[7], '"', '') AS url, t[10] AS traffic,
       replace(coalesce(t[11], ''), '"', '') AS referer, t[1] AS ip, time,
       replace(substr(time, 1, 10), '-', '') AS day
FROM local
WHERE len(t) >= 10 AND t[1] != '' AND time IS NOT NULL
),
secs AS (SELECT ip, url, time, epoch(strptime(time, '%Y-%m-%d %H:%M:%S')) AS s FROM records),
marked AS (
    SELECT *, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w > 1800 THEN 1 ELSE 0 END AS st
    FROM secs WINDOW w AS (PARTITION BY ip ORDER BY s)
), numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY ip ORDER BY s, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM marked
)
SELECT ip, min(time) AS session_start, max(time) AS session_end, count(*) AS hits, count(DISTINCT url) AS pages
FROM numbered GROUP BY ip, sid
