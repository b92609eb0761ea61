-- Rule lines with at least ten '|' fields (trailing empty fields dropped) and integer bounds.
WITH fields AS (
    SELECT string_split(regexp_replace(line, '\|+$', ''), '|') AS f FROM ip_rules
)
SELECT TRY_CAST(f[3] AS BIGINT) AS start_ip, TRY_CAST(f[4] AS BIGINT) AS end_ip,
       f[7] AS province, f[8] AS city, f[10] AS isp
FROM fields
WHERE len(f) >= 10 AND regexp_full_match(f[3], '[0-9]+') AND regexp_full_match(f[4], '[0-9]+')
