-- Access messages (each position once) that do not parse, with the first reason that applies.
WITH msgs AS (
    SELECT topic, "partition", "offset", first(value) AS value FROM access_messages GROUP BY ALL
), tok AS (
    SELECT *, CASE WHEN value IS NULL THEN NULL
                   WHEN value = '' THEN ['']
                   WHEN regexp_replace(value, ' +$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
    FROM msgs
), checked AS (
    SELECT *, CASE WHEN t IS NULL OR len(t) < 10 THEN 'short'
                   WHEN t[1] = '' THEN 'no_ip'
                   WHEN NOT regexp_full_match(t[4] || ' ' || t[5],
                        '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
                        OR try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]') IS NULL THEN 'bad_time'
              END AS reason
    FROM tok
)
SELECT topic, "partition", "offset", value, reason FROM checked WHERE reason IS NOT NULL
