-- Messages without an earlier one of the same bytes in the hour before.
WITH p AS (SELECT *, lag(publish_ts) OVER (PARTITION BY value ORDER BY publish_ts, msg_partition, msg_offset) AS sent FROM traffic_messages)
SELECT msg_partition, msg_offset, publish_ts, value FROM p
WHERE value IS NULL OR octet_length(value) = 0 OR sent IS NULL OR publish_ts - sent > INTERVAL 1 HOUR
