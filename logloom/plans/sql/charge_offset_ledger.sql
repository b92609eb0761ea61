-- Next offset per topic partition over every message, for the consumer group.
SELECT topic, 'charge-replica' AS groupid, "partition", max("offset") + 1 AS next_offset FROM change_messages GROUP BY topic, "partition"
