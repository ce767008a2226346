-- Congestion index and status label of every distinct archived reading.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s)
SELECT reading_id, congestion_index, status FROM sc
