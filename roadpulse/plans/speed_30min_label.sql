-- Each reading with its avenue's first speed 30 to 40 minutes later.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     k AS (SELECT * FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     lab AS (SELECT p.reading_id,
                   (SELECT min((o.timestamp, o.reading_id, o.current_speed))
                    FROM k o WHERE o.avenue = p.avenue
                      AND o.timestamp >= p.timestamp + 1800 AND o.timestamp <= p.timestamp + 1800 + 600) AS nxt
            FROM k p)
SELECT k.reading_id, k.avenue, make_timestamp(CAST(round(k.timestamp * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS event_ts, k.current_speed,
       lab.nxt[3] AS label_speed, CAST(lab.nxt[2] AS BIGINT) AS label_reading_id
FROM k JOIN lab ON lab.reading_id = k.reading_id
