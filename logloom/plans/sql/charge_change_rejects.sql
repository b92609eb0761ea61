-- Change messages (each position once, tombstones skipped) that cannot be applied, with the reason.
WITH msgs AS (
    SELECT topic, "partition", "offset", first(value) AS value FROM change_messages GROUP BY ALL
), decoded AS (
    SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS ok FROM msgs WHERE value IS NOT NULL
), events AS (
    SELECT *, CASE WHEN ok THEN json_extract_string(value, '$.op') END AS op,
           CASE WHEN ok THEN json_extract_string(value, '$.before.detail_sn') END AS before_key,
           CASE WHEN ok THEN json_extract_string(value, '$.after.detail_sn') END AS after_key
    FROM decoded
)
SELECT topic, "partition", "offset", op,
       CASE WHEN NOT ok THEN 'bad_json'
            WHEN op IS NULL OR op NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
            ELSE 'no_key' END AS reason
FROM events
WHERE NOT ok OR op IS NULL OR op NOT IN ('c', 'u', 'r', 'd')
   OR (CASE WHEN op = 'd' THEN before_key ELSE after_key END) IS NULL
