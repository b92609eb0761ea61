-- Located events and unmatched /16 blocks per province; NULL stands for blocks in which no rule has an address.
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
), ranges AS (
    SELECT DISTINCT province, start_ip, end_ip FROM rules WHERE start_ip <= end_ip
), addresses AS (
    SELECT ip_long, count(*) AS n FROM events WHERE ip_long IS NOT NULL GROUP BY 1
), located AS (
    SELECT DISTINCT ip_long, n, province FROM addresses JOIN ranges ON ip_long BETWEEN start_ip AND end_ip
), blocks AS (
    SELECT DISTINCT ip_long >> 16 AS block FROM addresses
    WHERE NOT EXISTS (SELECT 1 FROM rules r WHERE ip_long BETWEEN r.start_ip AND r.end_ip)
), touched AS (
    SELECT DISTINCT block, province FROM blocks LEFT JOIN ranges ON start_ip <= block * 65536 + 65535 AND end_ip >= block * 65536
), per_province AS (
    SELECT province, sum(n) AS events, 0 AS unmatched FROM located GROUP BY 1
    UNION ALL SELECT province, 0, count(*) FROM touched GROUP BY 1
    UNION ALL SELECT DISTINCT province, 0, 0 FROM ranges
)
SELECT province, sum(events)::BIGINT AS events,
       coalesce(sum(events) / nullif((SELECT sum(n) FROM (SELECT DISTINCT ip_long, n FROM located)), 0), 0.0) AS event_share,
       sum(unmatched)::BIGINT AS unmatched_blocks, coalesce(sum(unmatched) / nullif((SELECT count(*) FROM blocks), 0), 0.0) AS block_share
FROM per_province GROUP BY 1
