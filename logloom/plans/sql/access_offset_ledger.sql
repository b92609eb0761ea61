-- Next offset per topic partition over every message, for the consumer group.
SELECT topic, 'access-geo' AS groupid, "partition", max("offset") + 1 AS next_offset FROM access_messages GROUP BY topic, "partition"
