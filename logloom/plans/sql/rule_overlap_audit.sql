-- Distinct forward rules sharing at least one address with another distinct rule (inclusive bounds).
WITH fields AS (
    SELECT string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM ip_rules
), rules AS (
    SELECT DISTINCT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
           f[7] AS province, f[8] AS city, f[10] AS isp
    FROM fields
    WHERE len(f) >= 10 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
), forward AS (
    SELECT * FROM rules WHERE start_ip <= end_ip
)
SELECT a.start_ip, a.end_ip, a.province, a.city, a.isp, count(*) AS overlaps
FROM forward a JOIN forward b
  ON a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip
 AND NOT (a.start_ip = b.start_ip AND a.end_ip = b.end_ip
          AND a.province IS NOT DISTINCT FROM b.province AND a.city IS NOT DISTINCT FROM b.city
          AND a.isp IS NOT DISTINCT FROM b.isp)
GROUP BY ALL
