-- The whole archive, one row per reading, plus event_ts and UTC calendar columns.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     g AS (SELECT *, make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS event_ts,
                  CAST(hour(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) AS INTEGER) AS hour,
                  CAST(dayofweek(make_timestamp(CAST(floor(timestamp) AS BIGINT) * 1000000)) + 1 AS INTEGER) AS day_of_week FROM h)
SELECT reading_id, avenue, coords, timestamp, current_speed, free_flow_speed, confidence, archived_at,
       event_ts, hour, day_of_week, CASE WHEN day_of_week IN (1, 7) THEN 1 ELSE 0 END AS is_weekend
FROM g
