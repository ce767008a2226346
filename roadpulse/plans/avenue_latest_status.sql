-- Each avenue's latest reading (ties to the larger reading_id), scored.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY avenue ORDER BY timestamp DESC, reading_id DESC) AS rn
                FROM sc WHERE avenue IS NOT NULL AND timestamp IS NOT NULL)
SELECT avenue, reading_id, make_timestamp(CAST(round(timestamp * 1000000) AS BIGINT)) AT TIME ZONE 'UTC' AS event_ts, current_speed, free_flow_speed, congestion_index, status
FROM ranked WHERE rn = 1
