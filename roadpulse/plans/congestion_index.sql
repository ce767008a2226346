-- Congestion index of every distinct archived reading.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history)
SELECT reading_id, CAST(CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS DOUBLE) AS congestion_index FROM h
