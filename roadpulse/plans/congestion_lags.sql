-- Previous three congestion values per avenue, zero-filled.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     c AS (SELECT reading_id, avenue, timestamp, current_speed, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index
          FROM h WHERE avenue IS NOT NULL AND timestamp IS NOT NULL),
     cr AS (SELECT * FROM c WHERE current_speed IS NOT NULL AND NOT isnan(current_speed)
            AND congestion_index IS NOT NULL AND NOT isnan(congestion_index))
SELECT reading_id, avenue, congestion_index,
       coalesce(lag(congestion_index, 1) OVER w, 0) AS lag1,
       coalesce(lag(congestion_index, 2) OVER w, 0) AS lag2,
       coalesce(lag(congestion_index, 3) OVER w, 0) AS lag3
FROM cr WINDOW w AS (PARTITION BY avenue ORDER BY timestamp, reading_id)
