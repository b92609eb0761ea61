-- Course-site lines cleaned into content visits (content type and id from the URL).
WITH tok AS (
    SELECT line, CASE WHEN line = '' THEN ['']
                      WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
    FROM course_lines
), timed AS (
    SELECT *, CASE WHEN len(t) >= 12 AND regexp_full_match(t[4] || ' ' || t[5],
                        '\[[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\]')
                   THEN try_strptime(t[4] || ' ' || t[5], '[%d/%b/%Y:%H:%M:%S %z]') END AS ts
    FROM tok
), fields AS (
    SELECT *, strftime(make_timestamp(epoch_us(ts) + CAST(28800000000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS time,
           replace(t[12], '"', '') AS url, t[10] AS traffic_text, t[1] AS ip
    FROM timed
), pieces AS (
    SELECT *, CASE WHEN strpos(url, 'http://www.learnhub.test/') > 0 THEN
                  CASE WHEN rest = '' THEN ['']
                       WHEN regexp_replace(rest, '/+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(rest, '/+$', ''), '/') END END AS p
    FROM (SELECT *, substr(url, strpos(url, 'http://www.learnhub.test/') + 25) AS rest FROM fields)
), checked AS (
    SELECT *, coalesce(len(p), 0) >= 2 AS has_content,
           CASE WHEN len(t) < 12 THEN 'short'
                WHEN ts IS NULL THEN 'bad_time'
                WHEN NOT regexp_full_match(traffic_text, '[+-]?[0-9]+') OR TRY_CAST(traffic_text AS BIGINT) IS NULL THEN 'bad_traffic'
                WHEN coalesce(len(p), 0) >= 2 AND (NOT regexp_full_match(p[2], '[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL) THEN 'bad_id'
           END AS reason
    FROM pieces
)
SELECT url, CASE WHEN has_content THEN p[1] ELSE '' END AS cmsType,
       CASE WHEN has_content THEN TRY_CAST(p[2] AS BIGINT) ELSE 0 END AS cmsId,
       TRY_CAST(traffic_text AS BIGINT) AS traffic, ip, '' AS city, time, replace(substr(time, 1, 10), '-', '') AS day
FROM checked WHERE reason IS NULL
