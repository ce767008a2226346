-- Silences of more than 540 seconds between an avenue's messages, and their ends.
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
     s AS (SELECT avenue, publish_ts, lead(publish_ts) OVER (PARTITION BY avenue ORDER BY publish_ts) AS following FROM r WHERE avenue IS NOT NULL),
     g AS (SELECT * FROM s WHERE coalesce(following, (SELECT max(publish_ts) FROM traffic_messages)) - publish_ts > INTERVAL 540 SECOND)
SELECT avenue, publish_ts + INTERVAL 540 SECOND AS alert_ts, 'silent' AS alert FROM g
UNION ALL SELECT avenue, following, 'back' FROM g WHERE following IS NOT NULL
