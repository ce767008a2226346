-- Readings per status with null/NaN and negative index counts.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s)
SELECT status, count(*) AS readings,
       count(*) FILTER (WHERE congestion_index IS NULL OR isnan(congestion_index)) AS null_index,
       count(*) FILTER (WHERE congestion_index < 0) AS negative_index
FROM sc GROUP BY status
