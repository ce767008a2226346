-- 30-minute forecaster examples with complete features and label.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     k AS (SELECT * FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     lab AS (SELECT p.reading_id,
                   (SELECT min((o.timestamp, o.reading_id, o.current_speed))
                    FROM k o WHERE o.avenue = p.avenue
                      AND o.timestamp >= p.timestamp + 1800 AND o.timestamp <= p.timestamp + 1800 + 600) AS nxt
            FROM k p),
     f AS (SELECT k.reading_id, k.avenue, CAST(hour(make_timestamp(CAST(floor(k.timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS hour,
                  CAST(dayofweek(make_timestamp(CAST(floor(k.timestamp) AS BIGINT) * 1000000)) + 1 AS INTEGER) AS day_of_week,
                  k.current_speed, k.free_flow_speed, lab.nxt[3] AS label_speed
           FROM k JOIN lab ON lab.reading_id = k.reading_id)
SELECT * FROM f
WHERE current_speed IS NOT NULL AND NOT isnan(current_speed)
  AND free_flow_speed IS NOT NULL AND NOT isnan(free_flow_speed)
  AND label_speed IS NOT NULL AND NOT isnan(label_speed)
