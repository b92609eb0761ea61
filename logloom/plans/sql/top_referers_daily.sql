-- The ten most frequent referers of each day (ties by referer), empty and '-' referers left out.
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
counts AS (SELECT day, referer, count(*) AS hits FROM records WHERE referer NOT IN ('', '-') GROUP BY ALL)
SELECT day, rank, referer, hits FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, referer) AS INTEGER) AS rank FROM counts)
WHERE rank <= 10
