-- Status with its map colour and bar colour for every distinct reading.
WITH h AS (SELECT DISTINCT ON (reading_id) * FROM speed_history),
     s AS (SELECT *, CASE WHEN free_flow_speed > 0 THEN (free_flow_speed - current_speed) / free_flow_speed * 100 ELSE 0 END AS congestion_index FROM h),
     sc AS (SELECT *, CASE WHEN congestion_index < 20 THEN 'Fluide' WHEN congestion_index < 50 THEN 'Modere' ELSE 'Embouteillage' END AS status FROM s)
SELECT reading_id, status,
       CASE status WHEN 'Embouteillage' THEN [220, 20, 60, 160]
                   WHEN 'Modere' THEN [255, 165, 0, 160]
                   ELSE [34, 139, 34, 160] END::INTEGER[] AS color,
       CASE status WHEN 'Embouteillage' THEN 'red' WHEN 'Modere' THEN 'orange' ELSE 'green' END AS bar_color
FROM sc
