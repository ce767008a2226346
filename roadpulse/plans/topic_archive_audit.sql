-- Readings that the topic and its archive do not hold equally often.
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
     b AS (SELECT avenue, coords, timestamp, current_speed, free_flow_speed, confidence, 1 AS t, 0 AS a FROM r UNION ALL SELECT avenue, coords, timestamp, current_speed, free_flow_speed, confidence, 0, 1 FROM topic_archive)
SELECT avenue, coords, timestamp, current_speed, free_flow_speed, confidence, CAST(sum(t) AS BIGINT) AS in_topic, CAST(sum(a) AS BIGINT) AS in_archive
FROM b GROUP BY ALL HAVING sum(t) <> sum(a)
