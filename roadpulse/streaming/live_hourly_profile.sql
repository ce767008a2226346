-- Congestion per avenue and UTC clock hour over all usable messages.
WITH m AS (SELECT msg_partition, msg_offset, publish_ts,
                 coalesce(try(decode(value)),
                          try(decode(regexp_replace(value::VARCHAR, '\\x(F[5-9A-F]|C[01])',
                                                    '\\xEF\\xBF\\xBD', 'g')::BLOB))) AS txt
          FROM traffic_messages),
     j AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS js
          FROM m),
     r AS (SELECT msg_partition, msg_offset, publish_ts,
                 CASE WHEN json_type(js, '$.avenue') = 'VARCHAR' THEN js->>'$.avenue' END AS avenue,
                 CASE WHEN json_type(js, '$.coords') = 'VARCHAR' THEN js->>'$.coords' END AS coords,
                 CASE WHEN json_type(js, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.timestamp' AS DOUBLE) END AS timestamp,
                 CASE WHEN json_type(js, '$.current_speed') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.current_speed' AS DOUBLE) END AS current_speed,
                 CASE WHEN json_type(js, '$.free_flow_speed') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.free_flow_speed' AS DOUBLE) END AS free_flow_speed,
                 CASE WHEN json_type(js, '$.confidence') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') THEN CAST(js->>'$.confidence' AS DOUBLE) END AS confidence
          FROM j),
     rs AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM r),
     cr AS (SELECT * FROM rs WHERE avenue IS NOT NULL AND timestamp IS NOT NULL
                 AND current_speed IS NOT NULL AND congestion_index IS NOT NULL),
     h AS (SELECT *, CAST(floor(timestamp / 3600) AS BIGINT) AS slot FROM cr)
SELECT avenue, make_timestamp(slot * 3600000000) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(publish_ts) >= (slot + 1) * 3600000000) AS late_readings,
       count(*) FILTER (WHERE congestion_index >= 50) AS jam_readings, avg(congestion_index) AS avg_congestion
FROM h GROUP BY avenue, slot
