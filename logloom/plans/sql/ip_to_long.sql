-- Distinct event IP texts and their folded integer form.
SELECT ip,
       CASE WHEN regexp_full_match(ip, '[0-9]+(\.[0-9]+)*\.*')
            THEN list_reduce(list_transform(string_split(rtrim(ip, '.'), '.'), lambda x: TRY_CAST(x AS BIGINT)),
                             lambda a, b: (a << 8) | b)
       END AS ip_long
FROM (SELECT DISTINCT ip FROM ad_events WHERE ip IS NOT NULL)
