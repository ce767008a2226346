-- Each usable message beside its avenue's usual congestion for that UTC weekday and hour.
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
     usual AS (WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s)
SELECT avenue, CAST(dayofweek(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + 1 AS INTEGER) AS day_of_week, CAST(hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS hour,
       count(*) AS readings, avg(CASE WHEN NOT isnan(congestion_index) THEN congestion_index END) AS avg_congestion,
       count(*) FILTER (WHERE status = 'Embouteillage') / count(*) AS jam_share
FROM sc WHERE avenue IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2, 3),
     live AS (SELECT *, make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000) AS read_at FROM cr),
     timed AS (SELECT *, CAST(dayofweek(read_at) + 1 AS INTEGER) AS day_of_week, CAST(hour(read_at) AS INTEGER) AS hour FROM live)
SELECT t.msg_partition, t.msg_offset, t.avenue, t.day_of_week, t.hour, t.congestion_index,
       u.avg_congestion AS usual_congestion, coalesce(u.readings, 0) AS usual_readings
FROM timed t LEFT JOIN usual u ON t.avenue = u.avenue AND t.day_of_week = u.day_of_week AND t.hour = u.hour
